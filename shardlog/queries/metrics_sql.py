"""DuckDB reference SQL used to test the queries in ``metrics`` that have exact results."""

from shardlog.queries.decoding_sql import DECODED_LINES
from shardlog.queries.routing_sql import ENTRY_ROUTES, explode_routes

_ROUTES_WITH_VALUES = f"from ({ENTRY_ROUTES}) where series != '' and logged_at is not null and point_value is not null"

METRIC_POINTS = f"{_ROUTES_WITH_VALUES} and route_type = 'metrics'"

LINE_METRICS_ROUTES = f"from ({explode_routes(DECODED_LINES)}) where route_type = 'metrics' and series != ''"

APP_SERIES_TOTALS = f"""
    select coalesce(container_app, '') as app, series, count(*) as n_routes, count(point_value) as n_values,
        sum(point_value) as total_value
    from ({LINE_METRICS_ROUTES}) group by all"""

METRIC_MINUTE_ROLLUP = f"""
    select series, labels, date_trunc('minute', logged_at) as minute_start, count(*) as n_points,
        sum(point_value) as sum_value, min(point_value) as min_value, max(point_value) as max_value
    from ({METRIC_POINTS}) group by all"""

ALERT_SERIES_VALUES = f"""
    select series, labels, stat_type, date_trunc('minute', logged_at) as minute_start, count(*) as n_points,
        if(stat_type = 'counter', sum(point_value), last(point_value order by logged_at, entry_id, route_idx))
            as alert_value
    from ({_ROUTES_WITH_VALUES} and route_type = 'alerts' and stat_type in ('counter', 'gauge')) group by 1, 2, 3, 4"""

FLAG_METRIC_ANOMALIES = f"""
    with points as (select entry_id, route_idx, series, point_value, logged_at::date as log_date from ({METRIC_POINTS})),
    centers as (
        select series, log_date, quantile_disc(point_value, 0.5) as center
        from points group by series, log_date having count(*) >= 10),
    baselines as (
        select series, log_date + 1 as log_date, center, quantile_disc(abs(point_value - center), 0.5) as spread
        from points join centers using (series, log_date) group by 1, 2, 3)
    select entry_id, route_idx, series, point_value, center, spread,
        abs(point_value - center) > 6 * spread + 0.000001 as is_anomaly
    from points join baselines using (series, log_date)"""
