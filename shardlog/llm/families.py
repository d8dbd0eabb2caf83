"""Group languages into families using a known mapping, falling back to character n-gram similarity."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np

# ISO 639-1 codes of closely related languages.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}


def group_languages(
    profiles: Mapping[str, np.ndarray], known_families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Group the languages in ``profiles`` by family, with both families and languages sorted.

    ``profiles`` maps each language to its character n-gram counts. Languages missing from ``known_families``
    are clustered, and each resulting family is named after its first language.
    """
    family_by_language = {
        language: family
        for family, languages in known_families.items()
        for language in languages
    }
    unlisted = sorted(profiles.keys() - family_by_language.keys())
    for cluster in _cluster_profiles([profiles[language] for language in unlisted]):
        family_by_language |= {
            unlisted[member]: f"like {unlisted[min(cluster)]}" for member in cluster
        }
    families: dict[str, list[str]] = {}
    for language in sorted(profiles):
        families.setdefault(family_by_language[language], []).append(language)
    return dict(sorted(families.items()))


def _cluster_profiles(profiles: Sequence[np.ndarray]) -> list[list[int]]:
    """Group ``n`` profiles into ``ceil(sqrt(n))`` clusters by average-linkage agglomerative clustering.

    Cluster size is capped at twice that number, which limits the pairwise classifiers between and within families.
    """
    if not profiles:
        return []
    n_clusters = math.ceil(math.sqrt(len(profiles)))
    sqrt_freqs = np.sqrt(np.array(profiles) / np.sum(profiles, axis=1, keepdims=True))
    similarity = sqrt_freqs @ sqrt_freqs.T
    sizes = np.ones(len(profiles))
    np.fill_diagonal(similarity, -np.inf)
    clusters = {member: [member] for member in range(len(profiles))}
    while len(clusters) > n_clusters:
        i, j = divmod(int(similarity.argmax()), len(profiles))
        merged_similarity = np.average(
            similarity[[i, j]], axis=0, weights=sizes[[i, j]]
        )
        clusters[i] += clusters.pop(j)
        sizes[i] += sizes[j]
        similarity[i] = similarity[:, i] = np.where(
            sizes + sizes[i] <= 2 * n_clusters, merged_similarity, -np.inf
        )
        similarity[j] = similarity[:, j] = -np.inf
    return list(clusters.values())
