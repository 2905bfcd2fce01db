"""Hand-made wide exports: parsing, tagging, denominators, ties and window edges."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from viewcast.functions.language import label_of, language_of
from viewcast.operators import windows as W
from viewcast.operators.series import language_long, series_arrays
from viewcast.plans.profile import column_types_frame, null_counts_frame
from viewcast.plans.segments import page_totals_frame, ranked_pages
from viewcast.sources.wide import read_wide_csv, to_long

# A made-up export: keys with a comma and doubled quotes, and a last day that is empty.
CSV = """Page,2015-07-02,2015-07-03,2015-07-04,2015-07-05
Alpha_en.wikipedia.org,10,20,30,
Beta_en.wikipedia.org,30,,30,
"Gamma,""G""_en.wikipedia.org",,,,
Agent_fr.wikipedia.org,4,6,8,
Delta_es.wikipedia.org,1,2,3,
File_commons.wikimedia.org,5,5,5,
Easy_simple.wikipedia.org,7,7,7,
Roma_it.wikipedia.org,9,9,9,
"""


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write(CSV)
    df = read_wide_csv(spark, str(folder))
    return df.withColumnRenamed("Page", "page")


def test_inferred_types_and_nulls(wide):
    types = [r.data_type for r in column_types_frame(wide).orderBy("position").collect()]
    assert types == ["string", "int", "int", "int", "string"]
    nulls = {r.column: r.nulls for r in null_counts_frame(wide).collect()}
    assert [nulls[c] for c in wide.columns] == [0, 1, 2, 1, 8]
    keys = [r.page for r in wide.collect()]
    assert keys[2] == 'Gamma,"G"_en.wikipedia.org'


def test_to_long_keeps_nulls(wide):
    long = to_long(wide)
    assert long.count() == 32
    assert long.filter(F.col("views").isNull()).count() == 12
    assert long.select(F.min("day")).first()[0] == dt.date(2015, 7, 2)


def test_language_tags(spark):
    keys = [
        ("A_www.wikipedia.org_x", "ww"),
        ("A_en.m.wikipedia.org_x", "no_lang"),
        ("A_EN.wikipedia.org", "no_lang"),
        ("A_enXwikipediaYorg", "en"),
        ("de.wikipedia.org_fr.wikipedia.org_x", "de"),
        ("Easy_simple.wikipedia.org", "le"),
        ("File_commons.wikimedia.org", "no_lang"),
        (None, "no_lang"),
    ]
    df = spark.createDataFrame([(k,) for k, _ in keys], "page string")
    got = [r.language for r in df.select(language_of("page").alias("language")).collect()]
    assert got == [tag for _, tag in keys]
    labels = spark.createDataFrame([("en",), ("le",), ("no_lang",)], "language string")
    assert [r[0] for r in labels.select(label_of("language")).collect()] == ["English", None, "Unidentified"]


def test_daily_mean_denominator(wide):
    cast = wide.select("page", *[F.col(c).cast("double").alias("d_" + c.replace("-", "_")) for c in wide.columns[1:]])
    en = language_long(cast).filter(F.col("language") == "en").orderBy("t")
    assert [r.value for r in en.collect()] == pytest.approx([40 / 3, 20 / 3, 20.0, 0.0])
    # A repeated row counts in the denominator too.
    doubled = cast.unionByName(cast.filter(F.col("page").startswith("Alpha")))
    en2 = language_long(doubled).filter(F.col("language") == "en").orderBy("t")
    assert [r.value for r in en2.collect()] == pytest.approx([50 / 4, 40 / 4, 90 / 4, 0.0])
    langs = {r.language for r in language_long(cast).select("language").distinct().collect()}
    assert langs == {"en", "fr", "es", "no_lang"}


def test_ranking_tie_goes_to_smaller_page(wide):
    cast = wide.select("page", *[F.col(c).cast("double").alias("d_" + c.replace("-", "_")) for c in wide.columns[1:]])
    top = ranked_pages(cast, 5).filter(F.col("language") == "en").orderBy("rank").collect()
    assert [(r.page, r.total_views) for r in top] == [
        ("Alpha_en.wikipedia.org", 60.0),
        ("Beta_en.wikipedia.org", 60.0),
        ('Gamma,"G"_en.wikipedia.org', 0.0),
    ]
    totals = {r.page: r.total_views for r in page_totals_frame(cast).collect()}
    assert totals["Roma_it.wikipedia.org"] == 27.0


def test_window_edges(spark):
    df = spark.createDataFrame([("a", t, v) for t, v in enumerate([10.0, 20.0, 40.0, 20.0, 10.0])], "key string, t int, value double")
    out = df.select(
        "t",
        W.rolling_mean("value", ["key"], 3).alias("rm"),
        W.rolling_std("value", ["key"], 3).alias("rs"),
        W.log_difference("value", ["key"]).alias("ld"),
        W.holdout_split(["key"], 2).alias("split"),
        W.percentage_error(F.lit(20.0), F.lit(25.0)).alias("pe"),
    ).orderBy("t").collect()
    assert [r.rm for r in out][:2] == [None, None]
    assert [r.rm for r in out][2:] == pytest.approx([23.333333, 26.666667, 23.333333], abs=1e-6)
    assert [r.rs for r in out][2:] == pytest.approx([15.275252, 11.547005, 15.275252], abs=1e-6)
    assert out[0].ld is None
    assert [r.ld for r in out][1:] == pytest.approx([0.693147, 0.693147, -0.693147, -0.693147], abs=1e-6)
    assert [r.split for r in out] == ["train", "train", "train", "test", "test"]
    assert out[0].pe == 25.0


def test_series_arrays_modes(spark):
    df = spark.createDataFrame(
        [("p", 1.0, None), ("p", 3.0, None), ("q", None, 4.0)], "page string, d_2015_07_02 double, d_2015_07_03 double"
    )
    zero = {r.page: r.values for r in series_arrays(df, ["page"]).collect()}
    present = {r.page: r.values for r in series_arrays(df, ["page"], how="present_only").collect()}
    assert zero["p"] == [2.0, 0.0] and zero["q"] == [0.0, 4.0]
    assert present["p"] == [2.0, None] and present["q"] == [None, 4.0]


def test_fill_nulls_covers_empty_text_columns(wide):
    from viewcast.sources.wide import fill_nulls

    renamed = wide.select("page", *[F.col(c).alias("d_" + c.replace("-", "_")) for c in wide.columns[1:]])
    filled = fill_nulls(renamed)
    assert all(t == "double" for _, t in filled.dtypes[1:])
    row = filled.filter(F.col("page").startswith("Gamma")).first()
    assert list(row)[1:] == [0.0, 0.0, 0.0, 0.0]
    assert filled.filter(F.col("d_2015_07_05").isNull()).count() == 0
