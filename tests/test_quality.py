"""Each data-check kind against planted defects, and the audit over its declarations."""

from __future__ import annotations

from fleetlens.operators import quality as Q
from fleetlens.plans.checks import declared_checks


def _table(spark):
    return spark.createDataFrame(
        [("a", "EUR", 1, 2), ("a", "usd", 3, 2), (None, "GBP", 5, None), (None, None, None, 1), ("b", "EUR", 2, 1)],
        "id string, currency string, gross int, net int",
    )


def test_single_checks(spark):
    df = _table(spark)
    assert Q.not_null(df, "id").count() == 2
    assert [(r.unique_field, r.n_records) for r in Q.unique(df, "id").collect()] == [("a", 2)]
    assert [(r.value_field, r.n_records) for r in Q.accepted_values(df, "currency", ["EUR", "USD", "GBP"]).collect()] == [("usd", 1)]
    assert Q.holds(df, "net <= gross").count() == 1
    parent = spark.createDataFrame([("a",)], "id string")
    assert sorted(r.from_field for r in Q.references(df, "id", parent, "id").collect()) == ["b"]


def test_null_keys_pass_unique_but_fail_unique_together(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x")], "k string, v string")
    assert Q.unique(df, "k").count() == 0
    assert Q.unique_together(df, ["k"]).count() == 1


def test_audit_counts_every_kind_in_few_passes(spark):
    df = _table(spark)
    parent = spark.createDataFrame([("a",), ("c",)], "id string")
    checks = [
        Q.Check("t", Q.NOT_NULL, "id"),
        Q.Check("t", Q.UNIQUE, "id"),
        Q.Check("t", Q.ACCEPTED_VALUES, "currency", ("EUR", "USD", "GBP")),
        Q.Check("t", Q.EXPRESSION, "net <= gross"),
        Q.Check("t", Q.UNIQUE_TOGETHER, "id,currency"),
        Q.Check("t", Q.REFERENCES, "id", ("p", "id"), severity="warn"),
        Q.Check("p", Q.UNIQUE, "id"),
    ]
    report = {r.check_id: (r.violations, r.status) for r in Q.audit(spark, {"t": df, "p": parent}, checks).collect()}
    assert report == {
        "t:not_null:id": (2, "fail"),
        "t:unique:id": (1, "fail"),
        "t:accepted_values:currency": (1, "fail"),
        "t:expression:net <= gross": (1, "fail"),
        "t:unique_together:id,currency": (0, "pass"),
        "t:references:id": (1, "warn"),
        "p:unique:id": (0, "pass"),
    }


def test_declared_checks_cover_every_rule():
    checks = declared_checks()
    assert len(checks) == 445
    assert len({c.check_id for c in checks}) == 445
    assert sum(c.severity == "warn" for c in checks) == 7
    kinds = {}
    for c in checks:
        kinds[c.kind] = kinds.get(c.kind, 0) + 1
    assert kinds == {
        Q.NOT_NULL: 246, Q.UNIQUE: 34, Q.ACCEPTED_VALUES: 26, Q.REFERENCES: 59, Q.UNIQUE_TOGETHER: 14, Q.EXPRESSION: 66,
    }


def test_audit_needs_no_more_jobs_for_more_tables(spark):
    df = _table(spark)
    kinds = ((Q.NOT_NULL, ()), (Q.UNIQUE, ()), (Q.REFERENCES, ("t0", "id")))
    jobs = []
    for size in (2, 12):
        tables = {f"t{i}": df for i in range(size)}
        spark.sparkContext.setJobGroup(f"audit of {size}", "")
        report = Q.audit(spark, tables, [Q.Check(name, kind, "id", values) for name in tables for kind, values in kinds])
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"audit of {size}")))
        assert {(r.check_kind, r.violations) for r in report.collect()} == {(Q.NOT_NULL, 2), (Q.UNIQUE, 1), (Q.REFERENCES, 0)}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_audit_reads_each_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([("a", "b"), ("b", "c"), ("b", None)], 1).map(counted)
    df = spark.createDataFrame(rows, "id string, other string")
    checks = [
        Q.Check("t", Q.NOT_NULL, "other"),
        Q.Check("t", Q.UNIQUE, "id"),
        Q.Check("t", Q.REFERENCES, "other", ("t", "id")),
        Q.Check("t", Q.REFERENCES, "id", ("t", "other")),
    ]
    assert [r.violations for r in Q.audit(spark, {"t": df}, checks).collect()] == [1, 1, 1, 1]
    assert read.value == 3
