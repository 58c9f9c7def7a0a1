"""Declared schemas of the CRM source tables and of the two marts."""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()
HOURS = T.DecimalType(10, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Source tables, keyed by their logical name; the stored table is "crm_<name>".
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "lead": _struct(
        ("id", BIGINT), ("user_id", BIGINT), ("brand_name", STRING), ("category", STRING),
        ("store_format", STRING), ("source", STRING), ("brand_type", STRING), ("rent_type", STRING),
        ("size_range", STRING), ("created_at", TS), ("updated_at", TS),
    ),
    "deal": _struct(
        ("id", BIGINT), ("lead_id", BIGINT), ("user_id", BIGINT), ("code", STRING), ("group_id", BIGINT),
        ("state", INT), ("state_flows", STRING), ("loi_status", STRING), ("loi_reference", STRING),
        ("created_at", TS), ("updated_at", TS),
    ),
    "deal_task": _struct(
        ("id", BIGINT), ("deal_id", BIGINT), ("group_id", BIGINT), ("task_id", BIGINT),
        ("task_group_id", BIGINT), ("due_date", DATE), ("status", STRING), ("task_status", STRING),
        ("created_at", TS), ("updated_at", TS),
    ),
    "deal_comment": _struct(
        ("id", BIGINT), ("deal_id", BIGINT), ("deal_task_id", BIGINT), ("user_id", BIGINT),
        ("text", STRING), ("status", STRING), ("loi_reference", STRING), ("created_at", TS),
    ),
    "area": _struct(
        ("id", BIGINT), ("lead_id", BIGINT), ("type", STRING), ("mall_id", BIGINT), ("province", STRING),
    ),
    "area_deal": _struct(("area_id", BIGINT), ("deal_id", BIGINT)),
    "mall": _struct(
        ("id", BIGINT), ("code", STRING), ("name", STRING), ("type", STRING), ("province", STRING),
        ("region", STRING), ("district", STRING), ("area_code", STRING),
    ),
    "group": _struct(("id", BIGINT), ("name", STRING), ("code", STRING), ("type", STRING)),
    "user": _struct(
        ("id", BIGINT), ("username", STRING), ("first_name", STRING), ("last_name", STRING),
        ("role", STRING), ("last_active_date", DATE), ("created_at", TS),
    ),
    "user_access": _struct(("id", BIGINT), ("user_id", BIGINT), ("group_id", BIGINT)),
}

SOURCE_PREFIX = "crm_"


def stored_name(table: str) -> str:
    """Name under which a source table is stored, e.g. ``crm_lead``."""
    return SOURCE_PREFIX + table


LEAD_INSIGHT = T.StructType(
    [T.StructField("id", BIGINT, False)]
    + list(
        _struct(
            ("lead_id", BIGINT), ("deal_id", BIGINT), ("state", INT), ("lead_sender", STRING),
            ("category", STRING), ("store_format", STRING), ("source", STRING), ("brand_type", STRING),
            ("rent_type", STRING), ("size_range", STRING), ("lead_created_at", TS), ("deal_created_at", TS),
            ("type", STRING), ("mall_id", BIGINT), ("area_province", STRING), ("mall_name", STRING),
            ("mall_province", STRING), ("mall_type", STRING), ("mall_region", STRING),
            ("mall_district", STRING), ("province", STRING), ("lead_created_day_of_week", STRING),
            ("bin_size_range", STRING), ("deal_task_id", BIGINT), ("task_id", BIGINT), ("status", STRING),
            ("task_status", STRING), ("deal_task_due_date", STRING), ("deal_task_updated_at", TS),
            ("is_expired", BOOL), ("comment_id", BIGINT), ("user_id", BIGINT), ("text", STRING),
            ("comment_status", STRING), ("loi_reference", STRING), ("comment_created_at", TS),
            ("deal_status_label", STRING), ("deal_time_used", HOURS), ("first_contacted_time_used", HOURS),
            ("contacted_time_used", HOURS), ("time_first_activity", HOURS),
        ).fields
    )
)

USER_PERFORMANCE = T.StructType(
    [T.StructField("id", BIGINT, False)]
    + list(
        _struct(
            ("lead_id", BIGINT), ("lead_created_at", TS), ("deal_id", BIGINT), ("deal_code", STRING),
            ("group_id", BIGINT), ("state", INT), ("loi_status", STRING), ("deal_created_at", TS),
            ("deal_updated_at", TS), ("deal_task_id", BIGINT), ("assigned_group", BIGINT), ("task_id", BIGINT),
            ("task_group_id", BIGINT), ("task_due_date", DATE), ("deal_task_status", STRING),
            ("task_status", STRING), ("task_created_at", TS), ("task_updated_at", TS),
            ("deal_comment_id", BIGINT), ("deal_comment_user_id", BIGINT), ("text", STRING),
            ("status", STRING), ("comment_created_at", TS), ("time_close_deal_task", HOURS),
            ("time_first_activity", HOURS), ("time_first_contacted", HOURS), ("time_doing_task", HOURS),
            ("is_recent_task_on_deal", BOOL), ("group_name", STRING), ("code", STRING), ("type", STRING),
            ("region", STRING), ("area_code", STRING), ("province", STRING),
            ("user_comment_last_active_date", DATE), ("first_name", STRING), ("last_name", STRING),
            ("user_comment_created_at", TS), ("user_comment_first_last", STRING),
        ).fields
    )
)

MART_SCHEMAS: dict[str, T.StructType] = {
    "lead_insight": LEAD_INSIGHT,
    "user_performance": USER_PERFORMANCE,
}
