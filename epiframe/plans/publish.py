"""Jobs that write the stored tables: dimensions, report facts, hospitals, deletes.

The stored schema is declared once (:data:`TABLES`), with primary and foreign keys.
Spark does not enforce keys, so every job checks them before writing: children are
validated against the parent tables as stored, parents are written first, and a delete
follows the declared rules (cascade to dependent rows, or refuse while rows refer to
the parent). Each table is replaced by publishing a complete new version
(:meth:`TableStore.publish`), so readers never see an empty or partial table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from epiframe.functions import int_text
from epiframe.operators import dimensions as dims
from epiframe.operators.keys import BROADCAST_BYTES, broadcast_if_small, first_per_key, partitions_for
from epiframe.plans.ingest import FeedLoad, RejectedLinesError, load_feed
from epiframe.sources.inputs import RawInputs
from epiframe.sources.store import TableSpec, TableStore

CASCADE, RESTRICT = "cascade", "restrict"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The stored tables, parents before children.
TABLES = (
    TableSpec("states", _schema(("state_code", StringType()), ("state_name", StringType())), ("state_code",)),
    TableSpec(
        "districts",
        _schema(("district_id", IntegerType()), ("state_code", StringType()), ("district_name", StringType())),
        ("district_id",),
        {("state_code",): ("states", ("state_code",), RESTRICT)},
    ),
    TableSpec("postal_areas", _schema(("postal_code", IntegerType())), ("postal_code",)),
    TableSpec(
        "district_postal",
        _schema(("district_id", IntegerType()), ("postal_code", IntegerType())),
        ("district_id", "postal_code"),
        {
            ("district_id",): ("districts", ("district_id",), CASCADE),
            ("postal_code",): ("postal_areas", ("postal_code",), CASCADE),
        },
    ),
    TableSpec(
        "demographic_groups",
        _schema(("group_id", StringType()), ("sex", StringType()), ("age_min", IntegerType()), ("age_max", IntegerType())),
        ("group_id",),
    ),
    TableSpec(
        "population",
        _schema(("district_id", IntegerType()), ("group_id", StringType()), ("population", IntegerType())),
        ("district_id", "group_id"),
        {
            ("district_id",): ("districts", ("district_id",), CASCADE),
            ("group_id",): ("demographic_groups", ("group_id",), CASCADE),
        },
    ),
    TableSpec(
        "report_facts",
        _schema(
            ("report_id", LongType()), ("district_id", IntegerType()), ("group_id", StringType()),
            ("report_date", DateType()), ("cases", IntegerType()), ("deaths", IntegerType()),
            ("recoveries", IntegerType()),
        ),
        ("report_id",),
        {
            ("district_id",): ("districts", ("district_id",), CASCADE),
            ("group_id",): ("demographic_groups", ("group_id",), RESTRICT),
        },
    ),
    TableSpec(
        "hospitals",
        _schema(("district_id", IntegerType()), ("hospitals", IntegerType()), ("beds", IntegerType())),
        ("district_id",),
        {("district_id",): ("districts", ("district_id",), CASCADE)},
    ),
    TableSpec(
        "feed_rejects",
        _schema(("line_no", LongType()), ("object_id", LongType()), ("reason", StringType())),
        ("line_no",),
    ),
    TableSpec(
        "dimension_rejects",
        _schema(("table_name", StringType()), ("source", StringType()), ("line_no", LongType()), ("reason", StringType())),
        ("table_name", "source", "line_no"),
    ),
)

SPECS = {spec.name: spec for spec in TABLES}

# Views that present each measure as its own table of positive counts.
MEASURE_VIEWS = {"cases": "cases", "deaths": "deaths", "recoveries": "recoveries"}

DIMENSION_TABLES = ("states", "districts", "postal_areas", "district_postal", "demographic_groups", "population")


def open_store(store: TableStore) -> TableStore:
    """Declare every stored table in ``store`` (existing tables are kept)."""
    store.create_tables(TABLES)
    return store


def _small(store: TableStore, name: str, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """A stored dimension, hinted for broadcast when its counted size allows."""
    df = store.table(name)
    return broadcast_if_small(df, max_bytes)


# ---------------------------------------------------------------- dimensions


def build_dimensions(store: TableStore, inputs: RawInputs) -> DataFrame:
    """Write the six dimension tables and their quarantine, parents first.

    Each child is validated against its parents as stored. Returns one row per written
    table: table_name and rows (its row count), in writing order.
    """
    postal, wide, groups = inputs.postal_codes, inputs.population_wide, inputs.demographic_groups
    store.publish("states", dims.dim_states(postal))
    states = _small(store, "states")
    store.publish("districts", dims.dim_districts(postal, states))
    districts = _small(store, "districts")
    store.publish("postal_areas", dims.dim_postal_areas(postal))
    store.publish("district_postal", dims.bridge_district_postal(postal, districts))
    store.publish("demographic_groups", dims.dim_demographic_groups(groups))
    stored_groups = _small(store, "demographic_groups")
    store.publish("population", dims.load_population(wide, districts, stored_groups))
    store.publish("dimension_rejects", dims.dimension_rejects(postal, wide, states, districts))
    counts = [
        store.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(i).alias("_order")
        )
        for i, name in enumerate(DIMENSION_TABLES)
    ]
    return reduce(DataFrame.unionByName, counts).orderBy("_order").drop("_order")


# ---------------------------------------------------------------- report facts


def ingest_reports(store: TableStore, feed: DataFrame, strict: bool = False) -> DataFrame:
    """Validate a feed snapshot against the stored dimensions and publish it.

    The typed lines and the line chosen for each report id are staged once; the accepted
    facts and the quarantine both derive from them and are published as new versions, and
    the measure views follow the facts. The stage is removed at the end. In strict mode any
    rejected line raises :class:`RejectedLinesError` before anything is written, and
    the previously published facts stay as they were. Returns the published facts.
    """
    load = load_feed(feed, _small(store, "districts"), _small(store, "demographic_groups"))
    if strict:
        rejected = load.rejects.count()
        if rejected:
            raise RejectedLinesError(rejected)
    try:
        staged = FeedLoad(store.stage("feed_lines", load.lines))
        staged.winners = store.stage("feed_winners", staged.winners)
        facts_version = store.write_version("report_facts", staged.facts)
        with partitions_for(store.spark, staged.lines.count()):
            rejects_version = store.write_version("feed_rejects", staged.rejects)
    finally:
        store.drop_stages()
    store.switch_all({"report_facts": facts_version, "feed_rejects": rejects_version})
    for view, column in MEASURE_VIEWS.items():
        store.create_view(view, f"SELECT report_id, {column} AS n FROM {{report_facts}} WHERE {column} > 0")
    return store.table("report_facts")


# ---------------------------------------------------------------- hospitals


class InvalidHospitalLinesError(ValueError):
    """The hospital statistics file has invalid lines; nothing was written."""


def hospital_lines(positional: DataFrame) -> DataFrame:
    """Lines of the hospital file whose hospital count is not the not-reported sign '-'.

    ``positional`` has line_no, district_code, hospitals and beds as text. A null count
    is kept; the beds field is not checked here.
    """
    h = F.col("hospitals")
    return positional.where(h.isNull() | (h != "-"))


def check_hospitals(lines: DataFrame, districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed hospital rows and the lines that make the load fail, with a reason."""
    typed = lines.select(
        "line_no",
        int_text("district_code").alias("district_id"),
        int_text("hospitals").alias("hospitals"),
        int_text("beds").alias("beds"),
    )
    known = districts.select(F.col("district_id").alias("_known"))
    per_district = typed.groupBy("district_id").agg(F.count(F.lit(1)).alias("_copies"))
    checked = typed.join(known, F.col("district_id") == F.col("_known"), "left").join(
        per_district, "district_id", "left"
    )
    reason = (
        F.when(F.col("district_id").isNull() | F.col("hospitals").isNull() | F.col("beds").isNull(), "bad_value")
        .when(F.col("_known").isNull(), "unknown_district")
        .when(F.col("_copies") > 1, "duplicate_district")
    )
    flagged = checked.select("line_no", "district_id", "hospitals", "beds", reason.alias("reason"))
    return (
        flagged.where(F.col("reason").isNull()).select("district_id", "hospitals", "beds"),
        flagged.where(F.col("reason").isNotNull()).select("line_no", "reason"),
    )


def load_hospitals(store: TableStore, positional: DataFrame) -> DataFrame:
    """Load hospitals and beds per district, all or nothing.

    Lines with hospital count '-' are dropped first; every remaining line must carry
    integer district, hospital and bed counts, a stored district and a district no
    other line has. Otherwise :class:`InvalidHospitalLinesError` is raised and no table
    is written. Returns the published table.
    """
    rows, bad = check_hospitals(hospital_lines(positional), _small(store, "districts"))
    failures = bad.count()
    if failures:
        sample = [f"line {r['line_no']}: {r['reason']}" for r in bad.orderBy("line_no").limit(5).collect()]
        raise InvalidHospitalLinesError(f"{failures} invalid hospital line(s), nothing written: {sample}")
    store.publish("hospitals", rows)
    return store.table("hospitals")


# ---------------------------------------------------------------- inserts and deletes


def insert_rows(store: TableStore, table: str, rows: DataFrame, order: str) -> int:
    """Add those of ``rows`` that keep the keys of ``table``; returns how many were refused.

    Refused are rows whose parent row is missing (or not named), whose primary key is stored
    already, and all but the first by ``order`` of the others with the same primary key.
    """
    spec = store.specs[table]
    kept = rows.select(*spec.schema.names, order)
    for cols, (parent, pcols, _) in spec.foreign_keys.items():
        stored = store.table(parent).select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)])
        kept = kept.join(stored, list(cols), "left_semi")
    kept = kept.join(store.table(table), list(spec.primary_key), "left_anti")
    offered = rows.count()
    try:
        with partitions_for(store.spark, max(offered, _most_rows(store))):
            accepted = store.stage(table, first_per_key(kept, spec.primary_key, order).select(*spec.schema.names))
        refused = offered - accepted.count()
        store.append(table, accepted)
    finally:
        store.drop_stages()
    return refused


def _most_rows(store: TableStore) -> int:
    """Rows of the largest stored table."""
    return max(store.table(name).count() for name in store.specs)


class ReferencedRowsError(ValueError):
    """A delete was refused because other rows still refer to the rows to delete."""


def _references(store: TableStore, parent: str) -> list[tuple[str, tuple[str, ...], tuple[str, ...], str]]:
    """(child table, child columns, parent columns, rule) for every key naming ``parent``."""
    found = []
    for spec in store.specs.values():
        for cols, (target, pcols, rule) in spec.foreign_keys.items():
            if target == parent:
                found.append((spec.name, cols, pcols, rule))
    return found


def delete_rows(store: TableStore, table: str, condition) -> dict[str, int]:
    """Delete the rows of ``table`` matching ``condition`` and everything depending on them.

    Dependent rows under a cascading key are deleted too, level by level; a restricting
    key whose child rows still refer to a deleted row refuses the whole delete with
    :class:`ReferencedRowsError`, before any table changes. Each changed table is then
    published as a new version without the deleted rows. Returns deleted row counts.
    """
    with partitions_for(store.spark, _most_rows(store)):
        return _delete_rows(store, table, condition)


def _delete_rows(store: TableStore, table: str, condition) -> dict[str, int]:
    doomed = {table: store.table(table).where(condition)}
    left = {table: store.table(table).where(~F.coalesce(condition, F.lit(False)))}
    queue = [table]
    while queue:
        parent = queue.pop(0)
        parent_rows = doomed[parent]
        for child, cols, pcols, rule in _references(store, parent):
            keys = parent_rows.select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)]).distinct()
            hits = store.table(child).join(keys, list(cols), "left_semi")
            if rule == RESTRICT:
                if not hits.isEmpty():
                    raise ReferencedRowsError(
                        f"cannot delete from {parent}: rows of {child} refer to it through {', '.join(cols)}"
                    )
                continue
            doomed[child] = hits if child not in doomed else doomed[child].unionByName(hits)
            left[child] = left.get(child, store.table(child)).join(keys, list(cols), "left_anti")
            queue.append(child)
    # Every check passed: write the surviving rows of each table as new versions, and
    # only when all are written point the catalog at them.
    before = {name: store.table(name).count() for name in left}
    written = {name: store.write_version(name, rows.select(*store.table(name).columns)) for name, rows in left.items()}
    store.switch_all(written)
    return {name: before[name] - store.table(name).count() for name in left}
