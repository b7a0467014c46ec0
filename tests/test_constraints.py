from custodia.operators.constraints import check_constraints
from custodia.specs import DRUGS

SCHEMA = "ndc_code string, drug_name string, manufacturer string, drug_class string, load_id bigint, line_no int"


def test_violations(spark):
    long_name = "x" * 101
    rows = [
        ("N1", "ok", "m", "c", 1, 1),
        ("N2", None, "m", "c", 1, 2),                    # NULL drug_name
        ("N3", long_name, "m", "c" * 51, 1, 3),          # two lengths
        ("N4", "a", "m", "c", 1, 4), ("N4", "b", "m", "c", 2, 1),   # same key, two lines
        ("N5", "a", "m", "c", 3, 1), ("N5", "a", "m", "c", 3, 1),   # exact copies: not a key clash
        ("N6", "é" * 100, "m", "c", 3, 2),               # 100 code points is within the limit
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.ndc_code, r.load_id, r.line_no, r.violation) for r in check_constraints(df, DRUGS).collect())
    assert got == [
        ("N2", 1, 2, "not_null:drug_name"),
        ("N3", 1, 3, "length:drug_class"),
        ("N3", 1, 3, "length:drug_name"),
        ("N4", 1, 4, "primary_key:ndc_code"),
        ("N4", 2, 1, "primary_key:ndc_code"),
    ]


def test_precision_of_numbers_arriving_in_another_type(spark):
    from custodia.specs import POLICIES
    rows = [("P1", "h", "auto", None, None, 12345678.5, 1.0, "active", 1, 1),    # premium fits decimal(10,2)
            ("P2", "h", "auto", None, None, 123456789.0, 1.0, "active", 1, 2)]   # it does not
    df = spark.createDataFrame(rows, "policy_number string, policy_holder string, policy_type string, "
                                     "start_date date, end_date date, premium_amount double, "
                                     "coverage_limit double, status string, load_id bigint, line_no int")
    got = sorted((r.policy_number, r.violation) for r in check_constraints(df, POLICIES).collect()
                 if r.violation.startswith("precision"))
    assert got == [("P2", "precision:premium_amount")]
