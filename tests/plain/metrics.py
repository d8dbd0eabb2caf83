from __future__ import annotations

from datetime import timedelta
from statistics import median_low

from tests.plain import group_by_key, logs, truncate_to_minute


def group_values_by_day(tables):
    daily_points = group_by_key(
        logs.get_metric_points(tables),
        lambda point: (point.series, point.logged_at.date()),
    )
    return {
        key: sorted(point.value for point in points)
        for key, points in daily_points.items()
    }


def app_series_totals(tables):
    metric_rows = [
        (log.container_app or "", route.series, route.value)
        for _, log in logs.decode_valid_lines(tables)
        for route in logs.parse_routes(log.rawlog, "metrics")
    ]
    for key, rows in group_by_key(metric_rows, lambda row: row[:2]).items():
        values = [value for *_, value in rows if value is not None]
        yield *key, len(rows), len(values), sum(values) if values else None


def metric_minute_rollup(tables):
    for key, points in group_by_key(
        logs.get_metric_points(tables),
        lambda p: (p.series, p.labels, truncate_to_minute(p.logged_at)),
    ).items():
        values = [point.value for point in points]
        yield *key, len(values), sum(values), min(values), max(values)


def alert_series_values(tables):
    alerts = [
        point
        for point in logs.get_metric_points(tables, "alerts")
        if point.stat_type in ("counter", "gauge")
    ]
    for key, points in group_by_key(
        alerts,
        lambda p: (p.series, p.labels, p.stat_type, truncate_to_minute(p.logged_at)),
    ).items():
        latest = max(
            points, key=lambda point: (point.logged_at, point.entry_id, point.idx)
        )
        yield *key, len(points), (
            latest.value
            if latest.stat_type == "gauge"
            else sum(point.value for point in points)
        )


def flag_metric_anomalies(tables):
    baselines = {}
    for (series, day), values in group_values_by_day(tables).items():
        if len(values) >= 10:
            median = median_low(values)
            baselines[series, day + timedelta(days=1)] = median, median_low(
                abs(value - median) for value in values
            )
    for point in logs.get_metric_points(tables):
        if baseline := baselines.get((point.series, point.logged_at.date())):
            is_anomaly = abs(point.value - baseline[0]) > 6 * baseline[1] + 0.000001
            yield point.entry_id, point.idx, point.series, point.value, *baseline, is_anomaly
