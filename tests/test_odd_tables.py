"""Every batch job runs on the small copy with nulls, repeats and odd values.

The copy's rules table differs from the delivered one (a rule name spread over
two tags), so values are not compared here; the schema must not change.
"""

import functools
import inspect

import pytest

from wardline import jobs

BATCH_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_runs_on_odd_tables_with_a_stable_schema(spark, data_root, name):
    # The secret is made up for the test.
    job = functools.partial(getattr(jobs, name), **({"secret": "x"} if name == "deidentified_charges" else {}))
    odd = job(spark, str(data_root / "odd"))
    odd.count()
    assert odd.schema.simpleString() == job(spark, str(data_root / "sf0.001")).schema.simpleString()
