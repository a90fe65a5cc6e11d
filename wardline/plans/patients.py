"""Patient data joined to charges, merged over both hospitals, or taken out before charges are shared."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.matching import last_before

OLDEST_AGE = 90


def charge_address_at_service(transactions: DataFrame, patient_rows: DataFrame) -> DataFrame:
    """Each charge with the address that its patient had on the day of service, and since when it was on record.

    ``patient_rows`` holds every delivered patient row, not only the latest. A patient without an address then has NULL.
    """
    next_day = F.timestamp_seconds((F.unix_date("service_date") + 1).cast("long") * 86_400)
    charges = transactions.select("transaction_id", "service_date", "amount", "fk_patient_id")
    known = patient_rows.where("src_patient_id IS NOT NULL")
    return (last_before(charges, "fk_patient_id", next_day, known, "patient_id", "modified_date", ["address"])
            .select("transaction_id", "service_date", "amount", "known.address", F.col("known.modified_date").alias("recorded_at")))


def patient_master_record(patients: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per person: each field from the latest of the person's records that knows it.

    Ties go to the smallest patient_id. Outer blanks are cut; empty text, a first name ``null`` and an SSN without nine
    digits are not known.
    """
    def text(column: str) -> Column:
        trimmed = F.trim(column)
        return F.when(trimmed != "", trimmed)

    ssn = F.regexp_replace("ssn", "[^0-9]", "")
    fields = {"first_name": F.when(F.lower(text("first_name")) != "null", text("first_name")), "last_name": text("last_name"),
              "dob": F.col("dob"), "ssn": F.when(F.length(ssn) == 9, ssn), "phone_number": text("phone_number"),
              "address": text("address")}
    age = F.coalesce(-F.unix_micros("modified_date"), F.lit(1 << 62))
    latest = lambda value: F.min_by(value, F.when(value.isNotNull(), F.struct(age, "patient_id")))
    return (patients.join(clusters.select("patient_id", "cluster_id"), "patient_id").groupBy("cluster_id")
            .agg(F.count("*").alias("records"), *[latest(value).alias(name) for name, value in fields.items()],
                 F.max("modified_date").alias("last_modified")))


def patient_token(secret: str):
    """A function of a column that replaces an ID by a token, the same one for the same secret.

    The tokens are keyed hashes (HMAC-SHA256). Python tasks compute them, as the secret would otherwise be a literal that
    query plans and event logs show.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return token


def deidentified_charges(transactions: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """Charge lines that name no patient, where one patient's lines still share a token.

    Dates are reduced to the year of service, and birth dates to the age then, at most 90.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    day = lambda date: F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    years = F.floor((day("service_date") - day("dob")) / 10_000).cast("int")
    births = patients.select(F.col("patient_id").alias("fk_patient_id"), "dob")
    return transactions.join(births, "fk_patient_id", "left").select(
        patient_token(secret)("fk_patient_id").alias("patient_token"), F.year("service_date").alias("service_year"),
        F.when(F.col("dob") <= F.col("service_date"), F.least(years, F.lit(OLDEST_AGE))).alias("age"),
        "amount", "amount_type", "icd_code", "procedure_code", "line_of_business")
