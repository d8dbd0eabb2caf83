"""DuckDB reference SQL for testing one query in ``consumers``. The others require decompression and are omitted."""

from shardlog.queries.records_sql import SHARD_HIGH_WATER

RUN_POSITION_CONSUMER = f"""
    select shard_id, high_sequence as checkpoint_sequence, high_sub as checkpoint_sub from ({SHARD_HIGH_WATER})"""
