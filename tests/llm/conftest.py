from __future__ import annotations

import pytest

from shardlog.session import configure


@pytest.fixture(scope="package")
def spark(spark):
    """Create a separate session with few shuffle partitions, since task overhead dominates on these small inputs."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session
