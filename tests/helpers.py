"""Build small node folders from rows written in the tests.

All names, phone numbers and e-mail addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from nodestar import schemas

D = dt.date


def M(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def make_root(spark, tables: dict[str, list[tuple]], registry: list[tuple] | None = None) -> str:
    """A folder with one Parquet dataset per node table (missing tables are empty)."""
    root = tempfile.mkdtemp(prefix="nodestar-nodes-")
    registry = registry if registry is not None else [(0, "hq"), (1, "west"), (2, "coast")]
    spark.createDataFrame(registry, schemas.NODE_REGISTRY).write.parquet(
        f"{root}/node_registry.parquet")
    for table, schema in schemas.NODE_TABLES.items():
        spark.createDataFrame(tables.get(table, []), schema).coalesce(1).write.parquet(
            f"{root}/{table}.parquet")
    return root


def ben(node, bid, name="A B", gender="Female", dob=D(1990, 5, 5), county="Lake", sub="X",
        phone="+0007", reg=D(2021, 1, 1), active=True):
    return (node, bid, name, gender, dob, county, sub, phone, reg, active)


def proj(node, pid, name="P", desc=None, start=D(2021, 1, 1), end=D(2022, 1, 1), budget=M(100),
         status="active", theme="Health"):
    return (node, pid, name, desc, start, end, budget, status, theme)


def svc(node, sid, bid=1, pid=1, stype="Food", sdate=D(2021, 3, 4), loc="Lake", by="S", notes=None):
    return (node, sid, bid, pid, stype, sdate, loc, by, notes)


def fund(node, fid, pid=1, donor="Donor", amount=M(10), cur="KES", recv=D(2021, 3, 4),
         ftype="grant"):
    return (node, fid, pid, donor, amount, cur, recv, ftype)


def chap(node, cid=1, name="Chapter", hq=False):
    return (node, cid, name, "Region", "County", D(2015, 3, 1), "c@example.org", hq)
