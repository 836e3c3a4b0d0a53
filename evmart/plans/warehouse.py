"""Building, staging and publishing the six-table warehouse.

Dependency of the tables (what each is built from decides which rows it holds):

    income responses -> clean_income -> county_income
    registrations    -> clean_registrations -> vehicle_types, cafv_eligibility, utility_companies
    clean_registrations JOIN clean_income -> enriched -> location_info
    enriched JOIN the three key dimensions -> vehicles (the fact table)

The dimensions are built before the income join, so they can hold members no
fact row uses; building them after it would shift their keys.

Whole registration rows are never shuffled, but for lines read twice. All
other shuffles move pre-aggregated rows (first appearance per dimension
member, first position per ZIP code), and joins add small stored tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.functions import format_key
from evmart.operators.lookup import null_safe_lookup
from evmart.operators.ordering import FILE_ORDER, first_appearance, first_row_per_key, sequence_numbers
from evmart.plans.cleaning import (
    CLEAN_COLUMNS,
    DEFAULT_INCOME_YEAR,
    DEFAULT_LINE_CODE,
    INCOME_COLUMNS,
    check_income_year,
    clean_income,
    clean_registrations,
    declared_types,
    enrich,
)
from evmart.schema import LOAD_ORDER, WAREHOUSE_COLUMNS, WAREHOUSE_DATABASE, spark_type
from evmart.session import work_path
from evmart.sources import read_income_responses, read_registrations

LOCATION_PAYLOAD = [
    "fips_code",
    "county",
    "city",
    "state",
    "legislative_district",
    "latitude",
    "longitude",
    "census_tract_2020",
]


# ----------------------------------------------------------------- dimensions


def vehicle_types(clean: DataFrame) -> DataFrame:
    """Distinct (model_year, make, model, ev_type), keyed 'vm0001'... in sort order.

    Sorted by year, make and model (code point order, nulls last); tuples
    equal in those three are numbered by first appearance in file order.
    """
    firsts = first_appearance(clean, ["model_year", "make", "model", "ev_type"])
    order = [
        F.col("model_year").asc_nulls_last(),
        F.col("make").asc_nulls_last(),
        F.col("model").asc_nulls_last(),
        F.col("first_file").asc(),
        F.col("first_line").asc(),
    ]
    numbered = sequence_numbers(firsts, order, "_n")
    return numbered.select(format_key("vm", "_n", 4).alias("vehicle_type_id"), "model_year", "make", "model", "ev_type")


def _first_seen_dimension(clean: DataFrame, column: str, prefix: str, digits: int, id_col: str, name_col: str) -> DataFrame:
    firsts = first_appearance(clean, [column])
    numbered = sequence_numbers(firsts, [F.col("first_file").asc(), F.col("first_line").asc()], "_n")
    return numbered.select(format_key(prefix, "_n", digits).alias(id_col), F.col(column).alias(name_col))


def cafv_eligibility(clean: DataFrame) -> DataFrame:
    """Eligibility texts keyed 'cafv1'... in order of first appearance (null is a member)."""
    return _first_seen_dimension(clean, "cafv_eligibility", "cafv", 1, "cafv_id", "cafv_eligibility")


def utility_companies(clean: DataFrame) -> DataFrame:
    """Whole utility strings (pipe lists are not split) keyed 'uc001'... by first appearance."""
    return _first_seen_dimension(clean, "utility", "uc", 3, "utility_company_id", "utility_company_name")


#: Dimensions with generated keys, in the order in which the fact table looks them up: builder, key prefix and digits.
DIMENSIONS = {
    "vehicle_types": (vehicle_types, "vm", 4),
    "cafv_eligibility": (cafv_eligibility, "cafv", 1),
    "utility_companies": (utility_companies, "uc", 3),
}


def dimension(clean: DataFrame, name: str, known: DataFrame | None = None) -> DataFrame:
    """A dimension with generated keys; the members of ``known`` stay in it and keep theirs.

    New members are numbered after the highest key given, in the order that
    they would have in a dimension of their own.
    """
    build, prefix, digits = DIMENSIONS[name]
    fresh = build(clean)
    if known is None:
        return fresh
    key, *members = known.columns
    number = F.substring(key, len(prefix) + 1, 20).cast("long")
    last = known.agg(F.max(number)).first()[0] or 0
    given = known.select(*[F.col(m).alias(f"_{m}") for m in members])
    same = reduce(and_, [fresh[m].eqNullSafe(given[f"_{m}"]) for m in members])
    new = fresh.join(given, same, "left_anti").withColumn("_order", number)
    numbered = sequence_numbers(new, [F.col("_order").asc()], "_n")
    return known.unionByName(numbered.select(format_key(prefix, F.col("_n") + last, digits).alias(key), *members))


def county_income(income: DataFrame) -> DataFrame:
    """Every county of the chosen income, with or without vehicles."""
    return income.select("fips_code", "income_year", "percapita_income")


def location_info(enriched: DataFrame) -> DataFrame:
    """One row per ZIP code: the ZIP's first enriched registration in file order describes it."""
    return first_row_per_key(enriched, "postal_code", FILE_ORDER, LOCATION_PAYLOAD).select(
        "postal_code", *LOCATION_PAYLOAD
    )


def fact_vehicles(
    enriched: DataFrame,
    types: DataFrame,
    cafv: DataFrame,
    utilities: DataFrame,
) -> DataFrame:
    """One row per enriched registration with attributes replaced by dimension keys.

    Lookups are null-safe (a missing attribute matches the member standing
    for "missing") and their tables small, so the fact rows stream through one stage.
    """
    with_type = null_safe_lookup(enriched, types, ["model_year", "make", "model", "ev_type"], ["vehicle_type_id"])
    with_cafv = null_safe_lookup(with_type, cafv, ["cafv_eligibility"], ["cafv_id"])
    utils = utilities.withColumnRenamed("utility_company_name", "utility")
    with_util = null_safe_lookup(with_cafv, utils, ["utility"], ["utility_company_id"])
    return with_util.select(
        "dol_vehicle_id",
        "vehicle_type_id",
        "postal_code",
        "fips_code",
        "utility_company_id",
        "cafv_id",
        "vin",
        "electric_range",
        "base_msrp",
    )


def warehouse_declared(df: DataFrame, table: str) -> DataFrame:
    """A warehouse table with its declared column order and Spark types."""
    return declared_types(df, [(c, spark_type(t)) for c, t in WAREHOUSE_COLUMNS[table]])


# -------------------------------------------------------------------- staging


@dataclass
class StagedWarehouse:
    """The six tables of one build, written under ``root`` and read back.

    ``tables`` keeps staging precision (decimals wider than declared) so the
    constraint checks see every value; ``declared(name)`` gives the table as
    it is published. ``clean`` and ``income`` are the cleaned inputs.
    """

    root: str
    year: int
    line_code: int
    tables: dict[str, DataFrame]
    clean: DataFrame
    income: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def enriched(self) -> DataFrame:
        return enrich(self.clean, self.income)

    def declared(self, name: str) -> DataFrame:
        return warehouse_declared(self.tables[name], name)


def _write_read(df: DataFrame, path: str) -> DataFrame:
    """Write to a new folder (never over an existing one) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_warehouse(
    spark: SparkSession,
    registrations: DataFrame,
    responses: DataFrame | None,
    root: str,
    year: int = DEFAULT_INCOME_YEAR,
    line_code: int = DEFAULT_LINE_CODE,
    clean: DataFrame | None = None,
    income: DataFrame | None = None,
    keep_keys_of: Mapping[str, DataFrame] | None = None,
) -> StagedWarehouse:
    """Build all six tables and write them (and the cleaned inputs) under ``root``.

    Each written table cuts the lineage, so a lost executor costs at most
    the stage that was running, and later steps read compact Parquet instead
    of recomputing the registrations' shuffle. ``clean`` passes registrations
    already cleaned and stored from the same input, which are then reused;
    ``income`` passes cleaned income instead of ``responses``. Members of the dimensions in
    ``keep_keys_of`` stay and keep their keys.
    """
    year = check_income_year(year)
    income = _write_read(clean_income(responses, year, line_code) if income is None else income, f"{root}/_income")
    if clean is None:
        clean = _write_read(clean_registrations(registrations), f"{root}/_clean")
    enriched = enrich(clean, income)
    kept = keep_keys_of or {}
    builders = {
        **{name: lambda n=name: dimension(clean, n, kept.get(n)) for name in DIMENSIONS},
        "county_income": lambda: county_income(income),
        "location_info": lambda: location_info(enriched),
    }
    # These five tables depend only on the cleaned inputs; each is a handful of
    # small jobs, so they are submitted together rather than one after another.
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(lambda n=name: _write_read(builders[n](), f"{root}/{n}")) for name in builders}
        tables: dict[str, DataFrame] = {name: future.result() for name, future in futures.items()}
    fact = fact_vehicles(enriched, *[tables[name] for name in DIMENSIONS])
    tables["vehicles"] = _write_read(fact, f"{root}/vehicles")
    return StagedWarehouse(root=root, year=year, line_code=line_code, tables=tables, clean=clean, income=income)


_STAGED: dict[tuple, StagedWarehouse] = {}


def input_state(spark: SparkSession, path: str) -> tuple[str, int]:
    """A path with a hash of its files' names, sizes and times: another one once the input has changed."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return path, hash(tuple(sorted(found)))


def staged_from_paths(
    spark: SparkSession,
    registrations_path: str,
    income_path: str,
    year: int = DEFAULT_INCOME_YEAR,
    line_code: int = DEFAULT_LINE_CODE,
    refresh: bool = False,
) -> StagedWarehouse:
    """Stage the warehouse for these inputs once per session and reuse it.

    Reports over the warehouse all start from the same six tables; staging
    them once (in the session's shared work folder) means each report reads
    small Parquet tables instead of rebuilding them. Changed input files are
    staged anew; ``refresh`` rebuilds in any case.
    """
    app = spark.sparkContext.applicationId
    lines = input_state(spark, registrations_path)
    key = (app, lines, input_state(spark, income_path), int(year), int(line_code))
    if refresh or key not in _STAGED:
        root = work_path(spark, "staged", uuid.uuid4().hex)
        known_clean = None
        if not refresh:
            for other_key, other in _STAGED.items():
                if other_key[0] == app and other_key[1] == lines:
                    known_clean = other.clean
                    break
        _STAGED[key] = stage_warehouse(
            spark,
            read_registrations(spark, registrations_path),
            read_income_responses(spark, income_path),
            root,
            year,
            line_code,
            clean=known_clean,
        )
    return _STAGED[key]


def remember_staged(
    spark: SparkSession, registrations_path: str, income_path: str, staged: StagedWarehouse
) -> None:
    """Let later jobs of this session reuse a build staged from these inputs."""
    inputs = (input_state(spark, registrations_path), input_state(spark, income_path))
    _STAGED[(spark.sparkContext.applicationId, *inputs, int(staged.year), int(staged.line_code))] = staged


def staged_clean(spark: SparkSession, registrations_path: str) -> DataFrame:
    """Cleaned registrations, written once per session (they need no income).

    A warehouse already staged from the same file in this session shares
    its cleaned lines.
    """
    app = spark.sparkContext.applicationId
    lines = input_state(spark, registrations_path)
    key = (app, lines, "clean")
    if key not in _STAGED:
        for other_key, staged in _STAGED.items():
            if other_key[0] == app and other_key[1] == lines:
                return staged.clean
        root = work_path(spark, "clean", uuid.uuid4().hex)
        clean = _write_read(clean_registrations(read_registrations(spark, registrations_path)), root)
        _STAGED[key] = StagedWarehouse(root=root, year=0, line_code=0, tables={}, clean=clean, income=clean.limit(0))
    return _STAGED[key].clean


def clean_declared(clean: DataFrame) -> DataFrame:
    return declared_types(clean, CLEAN_COLUMNS)


def income_declared(income: DataFrame) -> DataFrame:
    return declared_types(income, INCOME_COLUMNS)


# ----------------------------------------------------------------- publishing


def published_log_path(warehouse_root: str) -> str:
    return f"{warehouse_root.rstrip('/')}/_published"


def publish(spark: SparkSession, staged: StagedWarehouse, warehouse_root: str, database: str | None = WAREHOUSE_DATABASE) -> str:
    """Publish a validated build: write the declared tables, then one commit record.

    The six tables are written under a new version folder first; only then
    is a one-row commit record added to the publish log. Readers take the
    latest record, so they see either the previous six tables or the new six,
    never a mix, and a run that stops before the record publishes nothing.
    That goes for readers of the catalog's ``database`` too (none if None).
    """
    version = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    version_root = f"{warehouse_root.rstrip('/')}/v={version}"
    for name in LOAD_ORDER:
        staged.declared(name).write.mode("errorifexists").parquet(f"{version_root}/{name}")
    if database is not None:
        add_catalog_version(spark, version, version_root, database)
    record = spark.createDataFrame(
        [(version, version_root, staged.year, staged.line_code)], "version string, path string, income_year int, line_code int"
    )
    record.coalesce(1).write.mode("errorifexists").json(f"{published_log_path(warehouse_root)}/{version}")
    if database is not None:
        show_latest_version(spark, warehouse_root, database)
    return version_root


def published_versions(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Every publication of the warehouse, oldest first: version, folder, income year and line code.

    Earlier versions stay readable; ``published_tables`` reads the latest.
    """
    log = published_log_path(warehouse_root)
    schema = "version string, path string, income_year int, line_code int"
    try:
        records = spark.read.schema(schema).json(f"{log}/*")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return records.orderBy("version")


def latest_published(spark: SparkSession, warehouse_root: str) -> str | None:
    """Folder of the latest published version, or None if nothing was published."""
    top = published_versions(spark, warehouse_root).orderBy(F.desc("version")).limit(1).collect()
    return top[0]["path"] if top else None


def published_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    path = latest_published(spark, warehouse_root)
    if path is None:
        return {}
    return {name: spark.read.parquet(f"{path}/{name}") for name in LOAD_ORDER}


# The catalog's database holds, for each of the six tables, a table of all published versions (a partition each) and
# a view of the latest one. The views read the latest version's name from the publish log, so the one record that
# publishes a version switches all six at once, and a query that joins several tables reads one version of all.


def versions_table(name: str) -> str:
    return f"{name}_versions"


def add_catalog_version(spark: SparkSession, version: str, version_root: str, database: str) -> None:
    """Make a version known to the catalog; no view shows it yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in LOAD_ORDER:
        table = f"{database}.{versions_table(name)}"
        columns = ", ".join(f"`{column}` {spark_type(declared)}" for column, declared in WAREHOUSE_COLUMNS[name])
        home = f"{version_root.rsplit('/', 1)[0]}/_catalog/{name}"  # holds nothing: each version has its own folder
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, version string) USING parquet PARTITIONED BY (version) LOCATION '{home}'")
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (version = '{version}') LOCATION '{version_root}/{name}'")


def show_latest_version(spark: SparkSession, warehouse_root: str, database: str) -> None:
    """Point the database at this warehouse's publish log, and create the views that follow it if absent."""
    log, path = f"{database}.published", published_log_path(warehouse_root)
    if spark.catalog.tableExists(log):
        spark.sql(f"ALTER TABLE {log} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {log} (version string) USING json OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")
    spark.catalog.refreshTable(log)
    for name in LOAD_ORDER:
        columns = ", ".join(f"`{column}`" for column, _ in WAREHOUSE_COLUMNS[name])
        latest = f"SELECT {columns} FROM {database}.{versions_table(name)} WHERE version = (SELECT max(version) FROM {log})"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {latest}")


def register_catalog(spark: SparkSession, warehouse_root: str, database: str = WAREHOUSE_DATABASE) -> None:
    """Create the database if absent, and show the latest published version in it, if there is one.

    This also completes a publication whose run stopped before the catalog followed.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    latest = published_versions(spark, warehouse_root).orderBy(F.desc("version")).limit(1).collect()
    if latest:
        add_catalog_version(spark, latest[0]["version"], latest[0]["path"], database)
        show_latest_version(spark, warehouse_root, database)
