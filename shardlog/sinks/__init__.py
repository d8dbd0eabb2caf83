"""Output sinks: file-based tables and batched message sinks."""
