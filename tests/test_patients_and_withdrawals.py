"""Point-in-time matching, withdrawals, master records and shared charges on made-up rows."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wardline.operators.matching import last_before
from wardline.plans import patients, withdrawals
from wardline.sources.tables import Warehouse

DAY = dt.datetime(2024, 1, 1)


def test_last_before_equals_a_search_for_each_row(spark):
    rng = random.Random(1)
    moment = lambda: DAY + dt.timedelta(hours=rng.randrange(9000))
    # Most rows share one key.
    key = lambda: rng.choice(["busy"] * 8 + ["a", "b", None])
    rows = [(i, key(), moment()) for i in range(400)]
    known = [(key(), rng.choice([moment(), moment(), None]), rng.choice(["x", "y", None])) for _ in range(300)]
    known += [(k, t, "z") for k, t, _ in known[:50]] + known[:20]
    found = last_before(spark.createDataFrame(rows, "id int, k string, t timestamp"), "k", F.col("t"),
                        spark.createDataFrame(known, "key string, since timestamp, value string"), "key", "since", ["value"])
    assert found.count() == len(rows)
    for r in found.collect():
        fits = [(t, v or "") for k, t, v in known if k is not None and k == r.k and t and t < r.t]
        assert (r.known and (r.known.since, r.known.value or "")) == (max(fits) if fits else None)


def history(rows, notices):
    """The versions of one charge, by going through its rows and notices in order."""
    versions = []
    for time, is_notice, amount in sorted([(t, 0, a) for t, a in rows] + [(t, 1, 0) for t in notices]):
        is_open = versions and versions[-1][2] is None
        if is_notice and is_open:
            versions[-1][2:] = [time, True]
        elif not is_notice and not (is_open and versions[-1][0] == amount):
            if is_open:
                versions[-1][2:] = [time, False]
            versions.append([amount, time, None, False])
    return sorted(map(tuple, versions), key=repr)


def test_withdrawals_equal_a_walk_through_each_charge(spark, scratch):
    rng, rows, notices = random.Random(2), {}, {}
    for key in ("T1", "T2", "T3", "T4", "T5", "T6"):
        # Few distinct times, so that rows and notices tie; rows of one time agree in their amount.
        amounts = {DAY + dt.timedelta(minutes=40 * t): rng.randrange(1, 3) for t in rng.sample(range(12), 6)}
        rows[key] = [*amounts.items()]
        notices[key] = [DAY + dt.timedelta(minutes=40 * rng.randrange(12)) for _ in range(rng.randrange(5))]
    charges = [(k, f"{k}-a", t, a, None, None, "C") for k in rows for t, a in rows[k]] + [(None, "a", DAY, 1, None, None, "C")]
    taken = [(k, t, "a") for k in notices for t in notices[k]] + [(None, DAY, "a")]
    rng.shuffle(charges)
    target = withdrawals.withdrawal_target(Warehouse(spark, scratch))
    for load in (1, 2, 3, 3):
        target.apply(withdrawals.charge_events(
            spark.createDataFrame(charges[load - 1::3], "src_transaction_id string, transaction_id string, "
                                  "src_modified_date timestamp, amount int, paid_amount int, paid_date date, amount_type string"),
            spark.createDataFrame(taken[load - 1::3], "TransactionID string, WithdrawnDate timestamp, datasource string")), load)
    found = withdrawals.with_withdrawals(target.read()).collect()
    for key in rows:
        mine = [(r.amount, r.valid_from, r.valid_to, r.withdrawn) for r in found if r.transaction_id == f"{key}-a"]
        assert sorted(mine, key=repr) == history(rows[key], notices[key]), key
    assert all(r.is_current == (r.valid_to is None) for r in found) and any(r.withdrawn for r in found)


def test_master_record_takes_each_field_from_the_latest_record_that_has_it(spark):
    # Made-up people.
    rows = [("1-a", " Ada ", "", dt.date(1980, 1, 1), "123-45-6789", None, "old", DAY),
            ("2-b", "NULL", "Low", None, "12", " ", "new", DAY + dt.timedelta(1)),
            ("3-b", None, "Late", None, None, "5", None, DAY + dt.timedelta(1)), ("4-a", None, None, None, None, None, None, None)]
    gold = spark.createDataFrame(rows, "patient_id string, first_name string, last_name string, dob date, ssn string, "
                                 "phone_number string, address string, modified_date timestamp")
    clusters = gold.select("patient_id", F.when(F.col("patient_id") == "4-a", "4-a").otherwise("1-a").alias("cluster_id"))
    found = sorted(map(tuple, patients.patient_master_record(gold, clusters).collect()))
    assert found == [("1-a", 3, "Ada", "Low", dt.date(1980, 1, 1), "123456789", "5", "new", DAY + dt.timedelta(1)),
                     ("4-a", 1, None, None, None, None, None, None, None)]


def test_shared_charges_name_no_patient_and_no_secret(spark, scratch):
    secret = "made-up-secret-for-this-test"
    births = {"p1": dt.date(2000, 2, 29), "p2": dt.date(1900, 1, 1), "p3": dt.date(2025, 1, 1), "p4": None}
    people = spark.createDataFrame([*births.items()], "patient_id string, dob date")
    days = [("p1", dt.date(2023, 2, 28)), ("p1", dt.date(2023, 3, 1)), ("p2", dt.date(2024, 1, 1)), ("p3", dt.date(2024, 1, 1)),
            ("p4", dt.date(2024, 1, 1)), ("?", dt.date(2024, 1, 1))]
    charges = spark.createDataFrame([(p, d, i, "C", "I1", 7, "x") for i, (p, d) in enumerate(days)],
                                    "fk_patient_id string, service_date date, amount int, amount_type string, icd_code string, "
                                    "procedure_code int, line_of_business string")
    shared = patients.deidentified_charges(charges, people, secret)
    rows = sorted(shared.collect(), key=lambda r: r.amount)
    assert [(r.service_year, r.age) for r in rows] == [(2023, 22), (2023, 23), (2024, 90), (2024, None), (2024, None), (2024, None)]
    tokens = [r.patient_token for r in rows]
    assert tokens[0] == tokens[1] and len({*tokens}) == 5 and tokens[0] != patients.deidentified_charges(
        charges, people, "another").where("amount = 0").first().patient_token
    shared.write.parquet(scratch)
    plans = shared._jdf.queryExecution().toString() + str(shared.schema)
    stored = b"".join(p.read_bytes() for p in Path(scratch.removeprefix("file:")).iterdir())
    assert secret not in plans and secret.encode() not in stored
    with pytest.raises(ValueError):
        patients.deidentified_charges(charges, people, "")
