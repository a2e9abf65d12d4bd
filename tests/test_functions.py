import pytest
from pyspark.sql import functions as F

from hourcast.functions import iso_date, rain_indicator, smallint_value, split_csv_line, strip_cr

RAIN_CASES = [
    (-1.75, -1), (-1.0, 0), (0.0, 0), (0.1, 0), (0.24, 0),
    (0.24999999999999997, 1), (0.25, 1), (0.5, 1), (0.75, 1), (1.0, 1), (1.24, 1),
    (1.25, 2), (2.25, 3),
]


def test_rain_indicator_edges(spark):
    df = spark.createDataFrame(RAIN_CASES, "p double, want int")
    got = df.select("want", rain_indicator(F.col("p")).alias("got")).collect()
    assert all(r.want == r.got for r in got)


def test_iso_date_is_strict(spark):
    df = spark.createDataFrame([("2024-02-09",), ("2024-02",), ("2024-1-5",), ("2024-02-30",), (" 2024-02-09",)], "d string")
    got = [r[0] for r in df.select(iso_date(F.col("d"))).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False]


def test_smallint_value(spark):
    df = spark.createDataFrame([("3",), ("-32768",), ("40000",), ("3.0",), ("x",)], "h string")
    assert [r[0] for r in df.select(smallint_value(F.col("h"))).collect()] == [3, -32768, None, None, None]


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ('"Мшанск, посёлок",1', ["Мшанск, посёлок", "1"]),
        ('"Пос. ""Ясный Ключ""",2', ['Пос. "Ясный Ключ"', "2"]),
        ('" outer ",x', [" outer ", "x"]),
        (",a,,", [None, "a", None, None]),
        ("a,b\r", ["a", "b"]),
    ],
)
def test_split_csv_line(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_csv_line(strip_cr(F.col("line")))).first()[0] == fields


def _field():
    from hypothesis import strategies as st

    return st.text(alphabet=st.sampled_from(list('ab ,"Ж\t')), max_size=6)


def test_split_matches_python_csv(spark):
    import csv
    import io

    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.lists(_field(), min_size=1, max_size=5), min_size=1, max_size=20))
    def check(rows):
        lines = []
        for fields in rows:
            buf = io.StringIO()
            csv.writer(buf, lineterminator="").writerow(fields)
            lines.append(buf.getvalue())
        df = spark.createDataFrame([(line,) for line in lines], "line string")
        got = [r[0] for r in df.select(split_csv_line(F.col("line"))).collect()]
        want = [[f if f != "" else None for f in next(csv.reader([line]))] if line else [None] for line in lines]
        assert got == want

    check()
