"""DuckDB reference SQL that the tests use to verify the queries in ``routing``."""

from shardlog.queries.decoding_sql import ENTRY_FIELDS, number, extract_json_string


def _json_string_or_default(json_col: str, key: str, default: str = "") -> str:
    value_expr = extract_json_string(f"json_extract({json_col}, '$.{key}')")
    return f"coalesce(nullif({value_expr}, ''), '{default}')"


def _with_route_meta(logs_sql: str) -> str:
    meta_columns = ", ".join(
        f"{_json_string_or_default('meta', key)} as {key}"
        for key in ("team", "kv_version", "kv_language")
    )
    return f"""
        select *, {meta_columns},
            coalesce([item for item in json_extract(meta, '$.routes[*]') if json_type(item) = 'OBJECT'], []) as routes
        from (select *, fields['_kvmeta'] as meta from ({logs_sql}))"""


def explode_routes(logs_sql: str) -> str:
    """Build a query that explodes each log into one row per route, resolving the route's value and labels."""
    return f"""
        with exploded as (
            select *, unnest(routes) as route, (generate_subscripts(routes, 1) - 1)::int as route_idx
            from ({_with_route_meta(logs_sql)})),
        listed as (
            select *, [{extract_json_string("item")} for item in json_extract(route, '$.dimensions[*]')] as items from exploded),
        named as (
            select *, {_json_string_or_default("route", "type")} as route_type, {_json_string_or_default("route", "rule")} as rule_name,
                {_json_string_or_default("route", "series")} as series, {_json_string_or_default("route", "value_field", "value")} as value_field,
                {_json_string_or_default("route", "stat_type", "counter")} as stat_type, {_json_string_or_default("route", "channel")} as channel,
                {_json_string_or_default("route", "message")} as message, {_json_string_or_default("route", "icon", ":ghost:")} as icon,
                {_json_string_or_default("route", "user", "logging-pipeline")} as post_user,
                if(list_count(items) = len(items), items, []) as dimension_list
            from listed)
        select *, coalesce(array_to_string(dimension_list, ','), '') as dimensions,
            {number("fields[value_field]")} as point_value,
            coalesce(array_to_string([
                item || '=' || coalesce({extract_json_string("fields[item]")}, '')
                for item in list_sort(list_distinct(dimension_list))], ','), '') as labels
        from named"""


ENTRY_ROUTES = explode_routes(ENTRY_FIELDS)
NOTIFICATIONS = f"from ({ENTRY_ROUTES}) where route_type = 'notifications' and channel != '' and message != ''"

EXTRACT_ROUTE_META = f"""
    select entry_id, team, kv_version, kv_language, len(routes)::int as n_routes from ({_with_route_meta(ENTRY_FIELDS)})"""

RULE_NAMES = f"select entry_id, route_idx, rule_name, route_type from ({ENTRY_ROUTES})"

METRICS_ROUTES = f"""
    select entry_id, route_idx, series, dimensions, value_field, rule_name
    from ({ENTRY_ROUTES}) where route_type = 'metrics' and series != ''"""

ANALYTICS_ROUTES = f"""
    select entry_id, route_idx, series, rule_name
    from ({ENTRY_ROUTES}) where route_type = 'analytics' and series != ''"""

NOTIFICATION_ROUTES = f"select entry_id, route_idx, channel, message, icon, post_user, rule_name from ({NOTIFICATIONS})"

ALERT_ROUTES = f"""
    select entry_id, route_idx, series, dimensions, stat_type, value_field, rule_name
    from ({ENTRY_ROUTES}) where route_type = 'alerts' and series != ''"""

AUDIT_ROUTING_RULES = f"""
    select team, rule_name, route_type, case
            when route_type not in ('metrics', 'analytics', 'notifications', 'alerts') then 'unknown_type'
            when if(route_type = 'notifications', channel = '' or message = '', series = '') then 'dropped'
            when route_type in ('metrics', 'alerts') and point_value is null then 'no_value'
            else 'ok' end as verdict,
        count(*) as n_routes, count(distinct entry_id) as n_entries, min(entry_id) as first_entry_id
    from ({ENTRY_ROUTES}) group by all"""

ROUTING_RULE_HISTORY = f"""
    with uses as (
        select *, [series, dimensions, value_field] is distinct from lag([series, dimensions, value_field]) over (
            partition by container_app, rule_name order by logged_at, entry_id, route_idx) as is_new
        from ({ENTRY_ROUTES})
        where route_type = 'metrics' and series != '' and logged_at is not null and container_app is not null),
    numbered as (
        select *, count_if(is_new) over (
            partition by container_app, rule_name order by logged_at, entry_id, route_idx)::int as version_no
        from uses),
    versions as (
        select container_app, rule_name, version_no, series, dimensions, value_field,
            count(*) as n_routes, min(logged_at) as valid_from
        from numbered group by all)
    select *, lead(valid_from) over (partition by container_app, rule_name order by version_no) as valid_to
    from versions"""

LOG_VOLUME_BY_TEAM = f"""
    with sized as (
        select arrival_ts::date as arrival_date, team, coalesce(container_app, '') as app,
            coalesce(strlen(rawlog), 0) as size
        from ({_with_route_meta(ENTRY_FIELDS)})),
    owners as (
        select app, team as usual from sized where team != '' and app != '' group by app, team
        qualify row_number() over (partition by app order by count(*) desc, team) = 1),
    volumes as (
        select arrival_date, coalesce(nullif(team, ''), usual, '') as team, app,
            count(*) as n_logs, sum(size)::bigint as n_bytes
        from sized left join owners using (app) group by 1, 2, 3)
    select *, n_bytes / nullif(sum(n_bytes) over (partition by arrival_date), 0) as day_share from volumes"""
