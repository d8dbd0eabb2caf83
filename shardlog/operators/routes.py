"""Extract the routes that a logger attached to each log. None of these transformations shuffle.

A structured log may carry routing metadata in its ``_kvmeta`` field: the owning team and a list
of routes, each describing a destination for the log. Typing is strict throughout: a non-string
value is read as an empty string.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_size, coalesce, expr, lit

from shardlog.functions.variants import RESERVED_KEYS, as_number, cast_strict
from shardlog.operators.frames import with_column_once, explode_items, with_sql_columns
from shardlog.operators.json_text import ensure_embedded_json, prefilter_by_keyword


class RouteType(NamedTuple):
    required: tuple[str, ...]
    optional: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.required, *self.optional, "rule_name")


# Supported route types. A route is dropped if any of its required values is empty.
ROUTE_TYPES = {
    "metrics": RouteType(("series",), ("dimensions", "value_field")),
    "analytics": RouteType(("series",), ()),
    "notifications": RouteType(("channel", "message"), ("icon", "post_user")),
    "alerts": RouteType(("series",), ("dimensions", "stat_type", "value_field")),
}

# Maps each string column of a route to its JSON key and the default for an empty value.
_ROUTE_STRING_FIELDS = {
    "route_type": ("type", ""),
    "rule_name": ("rule", ""),
    "series": ("series", ""),
    "value_field": ("value_field", "value"),
    "stat_type": ("stat_type", "counter"),
    "channel": ("channel", ""),
    "message": ("message", ""),
    "icon": ("icon", ":ghost:"),
    "post_user": ("user", "logging-pipeline"),
}
METADATA_FIELD = "_kvmeta"
_METADATA_STRING_FIELDS = ("team", "kv_version", "kv_language")
_ROUTE_COLUMNS = (*_ROUTE_STRING_FIELDS, "dimensions")


def _get_metadata_field(key: str, data_type: str) -> Column:
    return cast_strict(
        "embedded", f"struct<{METADATA_FIELD}: struct<{key}: {data_type}>>"
    )[METADATA_FIELD][key]


def _parse_route_list(columns: Iterable[str]) -> Column:
    """Parse a log's route objects, reading only the fields for ``columns``. Null if there is no route list."""
    field_ddl = {
        name: f"{key}: string" for name, (key, _) in _ROUTE_STRING_FIELDS.items()
    }
    field_ddl["dimensions"] = "dimensions: array<string>"
    return array_compact(
        _get_metadata_field(
            "routes", f"array<struct<{', '.join(field_ddl[name] for name in columns)}>>"
        )
    )


def get_owning_team() -> Column:
    """Return the team from a log's metadata, or an empty string."""
    return coalesce(_get_metadata_field("team", "string"), lit(""))


def get_routed_series(route_type: str) -> Column:
    """Return the non-empty series of a log's routes of the given type, preserving order and duplicates."""
    routes = _parse_route_list(["route_type", "series"])
    valid_routes = F.filter(
        routes, lambda route: (route["type"] == route_type) & (route["series"] != "")
    )
    return coalesce(valid_routes["series"], array())


def extract_route_meta(logs: DataFrame) -> DataFrame:
    """Add ``team``, ``kv_version``, ``kv_language``, the ``routes`` array and ``n_routes``.

    Elements of the route list that are not objects are skipped. The added columns are never null.
    """
    return ensure_embedded_json(logs).withColumns(
        {
            **{
                name: coalesce(_get_metadata_field(name, "string"), lit(""))
                for name in _METADATA_STRING_FIELDS
            },
            "routes": coalesce(_parse_route_list(_ROUTE_COLUMNS), array()),
            "n_routes": coalesce(array_size(_parse_route_list(["route_type"])), lit(0)),
        }
    )


def explode_routes(
    logs: DataFrame,
    columns: Iterable[str] = _ROUTE_COLUMNS,
    keep_unrouted: bool = False,
) -> DataFrame:
    """Return one row per route of any type, with ``route_idx`` and the route's ``columns``, defaults applied.

    ``dimensions`` is an array, which is empty if the route lists any non-string dimension. With
    ``keep_unrouted``, a log without routes is kept as one row with a null ``route_idx``.
    """
    column_exprs = {
        name: f"if(_route.{key} != '', _route.{key}, '{default}')"
        for name, (key, default) in _ROUTE_STRING_FIELDS.items()
    }
    # Non-string elements are parsed as null and nulls sort first, so only the first element needs checking.
    column_exprs["dimensions"] = (
        "if(get(sort_array(_route.dimensions), 0) is null, array(), _route.dimensions)"
    )
    selected_exprs = {name: column_exprs[name] for name in columns}
    routes = explode_items(
        ensure_embedded_json(logs),
        _parse_route_list(selected_exprs),
        "route_idx",
        "_route",
        keep_unrouted,
    )
    return with_sql_columns(routes, **selected_exprs).drop("_route")


def is_complete_route(*route_types: str) -> Column:
    """Return whether a row from :func:`explode_routes` has one of the given types and all its required values."""
    predicates = (
        " and ".join(
            [
                f"route_type = '{route_type}'",
                *(f"{name} != ''" for name in ROUTE_TYPES[route_type].required),
            ]
        )
        for route_type in route_types
    )
    return expr(" or ".join(predicates))


def _extract_routes_by_type(logs: DataFrame, route_type: str) -> DataFrame:
    routes = explode_routes(
        prefilter_by_keyword(logs, route_type),
        ["route_type", *ROUTE_TYPES[route_type].columns],
    )
    return routes.where(is_complete_route(route_type)).drop("route_type")


def extract_rule_names(logs: DataFrame) -> DataFrame:
    """Return one row per rule that matched a log, with ``rule_name`` and ``route_type``, including invalid routes."""
    return explode_routes(logs, ["rule_name", "route_type"])


def extract_metrics_routes(logs: DataFrame) -> DataFrame:
    """Return one row per metrics route: ``series``, ``dimensions``, ``value_field`` and ``rule_name``."""
    return _extract_routes_by_type(logs, "metrics")


def extract_analytics_routes(logs: DataFrame) -> DataFrame:
    """Return one row per analytics route: ``series`` and ``rule_name``."""
    return _extract_routes_by_type(logs, "analytics")


def extract_notification_routes(logs: DataFrame) -> DataFrame:
    """Return one row per chat notification: ``channel``, ``message``, ``icon``, ``post_user``, ``rule_name``."""
    return _extract_routes_by_type(logs, "notifications")


def alert_routes(logs: DataFrame) -> DataFrame:
    """Return one row per alert route: ``series``, ``dimensions``, ``stat_type``, ``value_field``, ``rule_name``."""
    return _extract_routes_by_type(logs, "alerts")


def resolve_route_values(routes: DataFrame) -> DataFrame:
    """Look up the log fields referenced by each metrics or alert route.

    ``value`` is the JSON number in the field named by ``value_field``, otherwise null. ``labels`` is
    a sorted, comma-separated list of ``name=text`` pairs, one per distinct dimension, where the text
    is the log's string field of that name.
    """
    reserved_keys_sql = ", ".join(f"'{key}'" for key in RESERVED_KEYS)
    routes = with_sql_columns(
        routes,
        _value=f"""case
            when value_field = 'value' then cast(embedded as struct<value: variant>).value
            when value_field in ({reserved_keys_sql}) then null
            else try_element_at(cast(embedded as map<string, variant>), value_field)
            end""",
    )
    resolved = with_column_once(routes, "value", as_number("_value"))
    resolved = with_sql_columns(
        resolved, _texts="try_cast(embedded as map<string, binary>)"
    )
    label_value_sql = (
        f"if(name in ({reserved_keys_sql}), null, string(try_element_at(_texts, name)))"
    )
    # Referencing _texts twice stops Catalyst from inlining it into the lambda, which would repeat the cast per dimension.
    labels_sql = f"""if(_texts is null, '', array_join(
        transform(sort_array(array_distinct(dimensions)), name -> concat(name, '=', coalesce({label_value_sql}, ''))), ','))"""
    return with_sql_columns(resolved, labels=labels_sql).drop("_value", "_texts")
