"""Declared schemas of the node tables and the warehouse star schema.

Every read goes through one of these ``StructType``s so that a node file with
drifting types is cast (or rejected) at the scan instead of deep inside a job.
Node tables carry ``source_node`` first: identity of a node row is
``(source_node, local id)`` because local ids restart at 1 in every node.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NODE_REGISTRY = _struct(("node_ord", _L), ("source_node", _S))

NODE_TABLES: dict[str, T.StructType] = {
    "chapters": _struct(
        ("source_node", _S), ("chapter_id", _L), ("chapter_name", _S), ("region", _S),
        ("county", _S), ("established_on", _D), ("contact_email", _S), ("is_hq", _B)),
    "beneficiaries": _struct(
        ("source_node", _S), ("beneficiary_id", _L), ("full_name", _S), ("gender", _S),
        ("date_of_birth", _D), ("county", _S), ("sub_county", _S), ("phone", _S),
        ("registered_on", _D), ("is_active", _B)),
    "projects": _struct(
        ("source_node", _S), ("project_id", _L), ("project_name", _S), ("description", _S),
        ("start_date", _D), ("end_date", _D), ("budget_ksh", MONEY), ("status", _S),
        ("thematic_area", _S)),
    "services": _struct(
        ("source_node", _S), ("service_id", _L), ("beneficiary_id", _L), ("project_id", _L),
        ("service_type", _S), ("service_date", _D), ("location", _S), ("delivered_by", _S),
        ("notes", _S)),
    "funds": _struct(
        ("source_node", _S), ("fund_id", _L), ("project_id", _L), ("donor_name", _S),
        ("amount_ksh", MONEY), ("currency", _S), ("received_on", _D), ("fund_type", _S)),
    "staff": _struct(
        ("source_node", _S), ("staff_id", _L), ("full_name", _S), ("role", _S), ("email", _S),
        ("phone", _S), ("joined_on", _D), ("is_active", _B)),
}

# Local primary key column of each node table.
NODE_KEYS = {
    "chapters": "chapter_id",
    "beneficiaries": "beneficiary_id",
    "projects": "project_id",
    "services": "service_id",
    "funds": "fund_id",
    "staff": "staff_id",
}

# Columns a node schema declares NOT NULL besides the key.
REQUIRED_COLUMNS = {"beneficiaries": "full_name", "projects": "project_name"}

# References inside one node: (child table, child column, parent table).
FOREIGN_KEYS = [
    ("services", "beneficiary_id", "beneficiaries"),
    ("services", "project_id", "projects"),
    ("funds", "project_id", "projects"),
]

# Declared column defaults applied when a batch lacks the column.
NODE_DEFAULTS = {
    "chapters": {"is_hq": False},
    "beneficiaries": {"is_active": True},
    "funds": {"currency": "KES"},
    "staff": {"is_active": True},
}

WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "dim_chapter": _struct(
        ("chapter_key", _L), ("chapter_id", _L), ("chapter_name", _S), ("region", _S),
        ("county", _S), ("is_hq", _B), ("source_node", _S)),
    "dim_beneficiary": _struct(
        ("beneficiary_key", _L), ("beneficiary_id", _L), ("full_name", _S), ("gender", _S),
        ("date_of_birth", _D), ("age_group", _S), ("county", _S), ("sub_county", _S),
        ("source_node", _S)),
    "dim_project": _struct(
        ("project_key", _L), ("project_id", _L), ("project_name", _S), ("thematic_area", _S),
        ("status", _S), ("start_date", _D), ("end_date", _D), ("budget_ksh", MONEY),
        ("source_node", _S)),
    "dim_date": _struct(
        ("date_key", _I), ("full_date", _D), ("year", _I), ("quarter", _I), ("month", _I),
        ("month_name", _S), ("week", _I), ("day_of_week", _S)),
    "fact_services": _struct(
        ("service_key", _L), ("service_id", _L), ("beneficiary_key", _L), ("project_key", _L),
        ("chapter_key", _L), ("date_key", _I), ("service_type", _S), ("location", _S),
        ("source_node", _S)),
    "fact_funds": _struct(
        ("fund_key", _L), ("fund_id", _L), ("project_key", _L), ("chapter_key", _L),
        ("date_key", _I), ("donor_name", _S), ("fund_type", _S), ("amount_ksh", MONEY),
        ("source_node", _S)),
}

STAR_TABLES = ["dim_date", "dim_chapter", "dim_beneficiary", "dim_project",
               "fact_services", "fact_funds"]

# Surrogate key of each star table.
STAR_KEYS = {"dim_date": "date_key", "dim_chapter": "chapter_key",
             "dim_beneficiary": "beneficiary_key", "dim_project": "project_key",
             "fact_services": "service_key", "fact_funds": "fund_key"}

# References of the fact tables: (fact table, column in both tables, dimension).
STAR_REFERENCES = [
    ("fact_services", "beneficiary_key", "dim_beneficiary"),
    ("fact_services", "project_key", "dim_project"),
    ("fact_services", "chapter_key", "dim_chapter"),
    ("fact_services", "date_key", "dim_date"),
    ("fact_funds", "project_key", "dim_project"),
    ("fact_funds", "chapter_key", "dim_chapter"),
    ("fact_funds", "date_key", "dim_date"),
]

AUDITED_TABLES = ["dim_chapter", "dim_beneficiary", "dim_project", "fact_services", "fact_funds"]

# Files that nodes sent, one row per delivery.
DELIVERIES = _struct(
    ("delivery_id", _L), ("source_node", _S), ("table_name", _S), ("loaded_on", _D),
    ("arrived_at", T.TimestampType()), ("row_count", _L))

SERVICE_ARRIVALS = _struct(("source_node", _S), ("service_id", _L), ("arrived_at", T.TimestampType()))

STREAMED_TABLES = NODE_TABLES | {"service_arrivals": SERVICE_ARRIVALS}

AUDIT_LOG = _struct(
    ("run_id", _S), ("run_timestamp", T.TimestampType()), ("chapter", _S), ("table_name", _S),
    ("rows_loaded", _L), ("status", _S))

REJECTS = _struct(("table_name", _S), ("source_node", _S), ("local_id", _L), ("reason", _S))


def node_columns(table: str) -> list[str]:
    """Columns of a node table without ``source_node``, in stored order."""
    return [f.name for f in NODE_TABLES[table].fields if f.name != "source_node"]


def node_schema_without_node(table: str) -> T.StructType:
    """Schema of a node table as one node stores it, without ``source_node``."""
    return T.StructType([f for f in NODE_TABLES[table].fields if f.name != "source_node"])
