import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from custodia.functions.masking import mask, mask_columns

# Known masks: first 12 hex digits of SHA-256 of the UTF-8 text (inputs made up).
VECTORS = [("4521", "b1ded99722cf"), ("0042", "1e20f383137a"), ("José", "24c2ab65b7ad"),
           ("", "e3b0c44298fc")]


def test_known_vectors(spark):
    df = spark.createDataFrame([(v,) for v, _ in VECTORS], "x string")
    got = {r.x: r.m for r in df.select("x", mask("x").alias("m")).collect()}
    assert got == dict(VECTORS)


def test_null_kept_by_default_and_hashed_as_text_none_on_request(spark):
    df = spark.createDataFrame([(None,)], "x string")
    row = df.select(mask("x").alias("keep"), mask("x", hash_nulls=True).alias("hashed")).first()
    assert row.keep is None
    assert row.hashed == "dc937b598926"


def test_mask_columns_skips_absent_and_keeps_others(spark):
    df = spark.createDataFrame([("a", "4521", "keep")], "claimant_name string, ssn_last4 string, other string")
    out = mask_columns(df, ["claimant_name", "ssn_last4", "not_there"])
    assert out.columns == df.columns
    row = out.first()
    assert row.ssn_last4 == "b1ded99722cf" and row.other == "keep"
    assert mask_columns(df, []).first() == df.first()


def test_salt_changes_the_mask(spark):
    df = spark.createDataFrame([("4521",)], "x string")
    assert df.select(mask("x", salt="s3cret").alias("m")).first().m != "b1ded99722cf"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_mask_equals_hashlib(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r.m for r in df.select(mask("x").alias("m")).collect()]
    assert got == [hashlib.sha256(t.encode("utf-8")).hexdigest()[:12] for t in texts]


def test_masking_runs_in_the_jvm(spark):
    df = spark.createDataFrame([("a",)], "x string").select(mask("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "sha2" in plan
