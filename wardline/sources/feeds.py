"""The ten raw hospital feeds and the rules table: declared schemas and readers.

A source folder holds one entry per table, ``<folder>/<table>.parquet``, which
may be a directory that new files keep arriving in, or a single Parquet file.
Batch reads take it as it is; stream reads list it incrementally, so a single
file is read through a glob that matches exactly that file.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

HOSPITALS = ("hosa", "hosb")
ENTITIES = ("departments", "providers", "patients", "encounters", "transactions")
RULES_TABLE = "dq_rules"

# Declared source schemas of the raw extracts, column names as the source
# systems deliver them, in delivery order.
_DEPARTMENTS = "DeptID string, Name string, datasource string"
_PROVIDERS = ("ProviderID string, FirstName string, LastName string, Specialization string, "
              "DeptID string, NPI bigint, datasource string")
_PATIENTS_A = ("PatientID string, FirstName string, LastName string, MiddleName string, "
               "SSN string, PhoneNumber string, Gender string, DOB date, Address string, "
               "ModifiedDate timestamp, datasource string")
_PATIENTS_B = ("ID string, L_Name string, F_Name string, M_Name string, DOB date, Gender string, "
               "SSN string, PhoneNumber string, Address string, datasource string, "
               "Updated_Date timestamp")
_ENCOUNTERS = ("EncounterID string, PatientID string, EncounterDate date, EncounterType string, "
               "ProviderID string, DepartmentID string, ProcedureCode bigint, "
               "InsertedDate timestamp, ModifiedDate timestamp, datasource string")
_TRANSACTIONS = ("TransactionID string, EncounterID string, PatientID string, ProviderID string, "
                 "DeptID string, VisitDate date, ServiceDate date, PaidDate date, "
                 "VisitType string, Amount decimal(18,2), AmountType string, "
                 "PaidAmount decimal(18,2), ClaimID string, PayorID string, "
                 "ProcedureCode bigint, ICDCode string, LineOfBusiness string, "
                 "MedicaidID string, MedicareID string, InsertDate timestamp, "
                 "ModifiedDate timestamp, datasource string")

FEED_DDL = {
    "hosa_departments": _DEPARTMENTS,
    "hosb_departments": _DEPARTMENTS,
    "hosa_providers": _PROVIDERS,
    "hosb_providers": _PROVIDERS,
    "hosa_patients": _PATIENTS_A,
    "hosb_patients": _PATIENTS_B,
    "hosa_encounters": _ENCOUNTERS,
    "hosb_encounters": _ENCOUNTERS,
    "hosa_transactions": _TRANSACTIONS,
    "hosb_transactions": _TRANSACTIONS,
}
RULES_DDL = "name string, constraint string, tag string"

FEEDS = tuple(FEED_DDL)
SEVERITY = ("ok", "extra", "type_mismatch", "missing")


def feed_name(hospital: str, entity: str) -> str:
    return f"{hospital}_{entity}"


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def ddl_to_struct(ddl: str) -> T.StructType:
    """Parse a flat ``name type, ...`` column list (no session needed)."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_text = item.strip().split(None, 1)
        type_text = type_text.strip().lower()
        match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", type_text)
        dtype = T.DecimalType(int(match[1]), int(match[2])) if match else _SIMPLE_TYPES[type_text]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def declared_schema(table: str) -> T.StructType:
    return ddl_to_struct(RULES_DDL if table == RULES_TABLE else FEED_DDL[table])


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(hpath) and store.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """Path a file stream can list: the directory itself, or a one-file glob."""
    if is_directory(spark, path):
        return path
    # The file stream source only lists directories or globs; the bracket
    # class matches the final character literally, so the glob names one file.
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Batch read of a raw table as delivered (schema from the files)."""
    return spark.read.parquet(table_path(source_dir, table))


def _footer_schema(path: str) -> T.StructType:
    """The Spark schema of one Parquet file, from its footer alone."""
    filesystem, name = fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(name) as file:
        schema = pq.ParquetFile(file).schema
    instants = {schema.column(i).path for i in range(len(schema)) if schema.column(i).physical_type == "INT96"}
    return T.StructType([
        T.StructField(f.name, T.TimestampType() if f.name in instants
                      else from_arrow_type(f.type, prefer_timestamp_ntz=True))
        for f in schema.to_arrow_schema()])


def file_schemas(table: DataFrame) -> dict[str, T.StructType]:
    """Each distinct schema among the Parquet files of ``table``, under the name of a file that has it.

    Spark takes a table's schema from one file. Here tasks read the footers of
    all files, and the driver gets one row for each distinct schema.
    """
    files = table.inputFiles()
    if len(files) < 2:
        return {file: table.schema for file in files}

    def footers(batches):
        for batch in batches:
            paths = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"file": paths, "schema": [_footer_schema(p).json() for p in paths]})

    found = (table.sparkSession.createDataFrame([(f,) for f in files], "file string")
             .mapInArrow(footers, "file string, schema string")
             .groupBy("schema").agg(F.min("file").alias("file")).orderBy("file").collect())
    return {row.file: T.StructType.fromJson(json.loads(row.schema)) for row in found}


def read_feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Batch read of a raw feed, each file checked against the declared schema.

    A missing or mistyped declared column raises (see ``compare_schema``);
    names match case-insensitively, and extra columns are passed through.
    """
    df = read_table(spark, source_dir, table)
    found = file_schemas(df)
    check_feed(table, found)
    if len(found) > 1:
        # Spark takes the columns of one file; the others may have more.
        df = spark.read.schema(_all_columns(table, found)).parquet(table_path(source_dir, table))
    return df


def _all_columns(table: str, found: dict[str, T.StructType]) -> T.StructType:
    """The declared columns and every extra one of the files."""
    declared = declared_schema(table).fields
    names = {f.name.lower() for f in declared}
    extra = {f.name.lower(): f for schema in found.values() for f in schema.fields if f.name.lower() not in names}
    return T.StructType([*declared, *extra.values()])


def check_feed(table: str, found: dict[str, T.StructType]) -> None:
    """Raises if a file in ``found`` lacks a declared column or has another type for it."""
    for file, schema in found.items():
        problems = [r for r in compare_schema(table, schema) if r[4] in ("missing", "type_mismatch")]
        if problems:
            raise ValueError(f"feed {table} does not match its declared schema in {file}: {problems}")


def stream_schema(spark: SparkSession, source_dir: str, table: str) -> T.StructType:
    """Declared schema plus any extra columns found in the files already present."""
    declared = declared_schema(table)
    try:
        found = file_schemas(read_table(spark, source_dir, table))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared  # an empty folder has no files to take a schema from
    check_feed(table, found)
    return _all_columns(table, found)


def stream_feed(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental read of a raw feed: each file once, with the declared schema."""
    reader = spark.readStream.schema(stream_schema(spark, source_dir, table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, table_path(source_dir, table)))


def compare_files(table: str, found: dict[str, T.StructType]) -> list[tuple]:
    """``compare_schema`` over all files of a feed: one row for a column, from the file that fits it least."""
    worst = {}
    for schema in found.values():
        for row in compare_schema(table, schema):
            name = row[1].lower()
            if name not in worst or SEVERITY.index(row[4]) > SEVERITY.index(worst[name][4]):
                worst[name] = row
    return list(worst.values())


def compare_schema(table: str, found: T.StructType) -> list[tuple]:
    """Rows (feed, column, expected_type, found_type, status) for one feed.

    Names compare case-insensitively; column order does not matter.
    """
    expected = {f.name.lower(): f for f in declared_schema(table).fields}
    actual = {f.name.lower(): f for f in found.fields}
    rows = []
    for f in declared_schema(table).fields:
        got = actual.get(f.name.lower())
        exp_type = f.dataType.simpleString().lower()
        if got is None:
            rows.append((table, f.name, exp_type, None, "missing"))
        else:
            got_type = got.dataType.simpleString().lower()
            status = "ok" if got_type == exp_type else "type_mismatch"
            rows.append((table, f.name, exp_type, got_type, status))
    for f in found.fields:
        if f.name.lower() not in expected:
            rows.append((table, f.name, None, f.dataType.simpleString().lower(), "extra"))
    return rows
