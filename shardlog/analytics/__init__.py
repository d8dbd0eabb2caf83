"""Reports, metrics and models over records, logs and receipts. Days and hours are UTC."""
