"""DuckDB reference SQL for the tests: full results of three queries, and two more without their final verdicts."""

REPEATED_SUBSTRINGS = r"""
    with split as (select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents),
    placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
    windowed as (
        select *, string_agg(word, ' ') over ahead as phrase, count(*) over ahead = 20 as is_whole
        from placed window ahead as (partition by doc_id order by place rows between current row and 19 following)),
    judged as (
        select *, is_whole and row_number() over (partition by phrase order by doc_id, place) > 1 as is_later
        from windowed),
    covered as (
        select *, bool_or(is_later) over (partition by doc_id order by place rows 19 preceding) as is_removed
        from judged)
    select doc_id, count(word) as n_words, count(*) filter (is_removed) as n_removed,
        sha256(coalesce(string_agg(word, ' ' order by place) filter (not is_removed), '')) as kept_sha256
    from documents left join covered using (doc_id) group by doc_id"""

URL_RULE_MATCHES = """
    with rules(verdict, domain, prefix) as (values
        ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
    parsed as (
        select page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
        from pages)
    select page_id, host, path, domain || prefix as rule, verdict
    from parsed left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, prefix)
    qualify row_number() over (partition by page_id order by length(rule) desc) = 1"""

QUALITY_BASE = r"""
    with split as (
        select doc_id, coalesce(text, '') as body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
            [line for line in string_split(body, chr(10)) if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
        from documents),
    windowed as (
        select doc_id, start, string_agg(word, ' ') over ahead as phrase
        from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as start from split)
        window ahead as (partition by doc_id order by start rows between current row and 4 following)
        qualify count(*) over ahead = 5),
    repeated as (select doc_id, start from windowed qualify count(*) over (partition by doc_id, phrase) > 1),
    covered as (
        select doc_id, count(distinct place) as n
        from (select doc_id, unnest(range(start, start + 5)) as place from repeated) group by doc_id)
    select doc_id, len(words) as n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines,
        coalesce(n, 0) as n_repeat_words,
        n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed
    from split left join covered using (doc_id)"""

PHRASE_COLLOCATIONS = r"""
    with pieces as (
        select coalesce(lang, 'und') as lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
            '[^\x20\x09]+') as words
        from documents),
    counts as (
        select lang, words, count(*) as f from (
            select lang, unnest(flatten([[words[start:start + width - 1] for start in range(1, len(words) - width + 2)]
                for width in [1, 2, 3]])) as words
            from pieces)
        group by all),
    candidates as (select * from counts where len(words) > 1 and f >= 10),
    absorbing as (select lang, unnest([words[1:2], words[2:3]]) as words, f from candidates where len(words) = 3),
    cuts as (
        select lang, words, f as a, unnest(range(1, len(words))) as cut from candidates as c
        where not exists (from absorbing as o where o.lang = c.lang and o.words = c.words and 100 * o.f >= 50 * c.f)),
    scored as (
        select c.lang, array_to_string(c.words, ' ') as phrase, a, head.f as l, tail.f as r,
            (1000000 * a::hugeint * a // (l::hugeint * r))::bigint as score
        from cuts as c
        join counts as head on head.lang = c.lang and head.words = c.words[1:cut]
        join counts as tail on tail.lang = c.lang and tail.words = c.words[cut + 1:]
        qualify row_number() over (partition by c.lang, c.words order by score, cut) = 1)
    select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
        phrase, a, l, r, n, score
    from scored join (select lang, sum(f)::bigint as n from counts where len(words) = 1 group by lang) using (lang)
    qualify rank <= 2000"""

MINHASH_GROUPS = r"""
    with recursive split as (
        select doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') as words
        from documents),
    shingles as (
        select distinct doc_id, string_agg(word, ' ') over ahead as shingle
        from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split)
        window ahead as (partition by doc_id order by place rows between current row and 4 following)
        qualify place = 1 or count(*) over ahead = 5),
    sizes as (
        select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by all),
    links as (
        select one, other
        from (select a.doc_id as one, b.doc_id as other, count(*) as common
            from shingles as a join shingles as b using (shingle) group by all)
        join sizes as a on a.doc_id = one join sizes as b on b.doc_id = other
        where 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
    reached(doc_id, other) as (
        select doc_id, doc_id from sizes
        union select doc_id, links.other from reached join links on links.one = reached.other)
    select doc_id, n_shingles, min(other) as component_id, doc_id = min(other) as kept
    from sizes join reached using (doc_id) group by doc_id, n_shingles"""
