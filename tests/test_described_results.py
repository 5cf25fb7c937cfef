"""Files that must keep every value, and results whose numbers come from a model."""

from __future__ import annotations

from tessera.plans import ratings
from tessera.sources import files


def test_text_files_keep_every_value(spark, tmp_out):
    # made-up values that hold what separated text uses for itself
    values = [None, "", " a ", "007", 'say "x"', '"', "a\\nb", "\\", "\\\n\\", "a\r\nb", "a,b=c|d\te", "\\N", "\\c\\e", "#é漢", "''"]
    df = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "id long, x string, y string")
    for name, sep in (("csv", ","), ("tsv", "\t"), ("psv", "|")):
        files.write_escaped(df, f"{tmp_out}/{name}", sep)
        back = files.read_escaped(spark, f"{tmp_out}/{name}", df.schema, sep)
        assert [tuple(r) for r in back.orderBy("id").collect()] == [(i, v, v) for i, v in enumerate(values)]
    files.write_pairs(df, f"{tmp_out}/kv")
    back = files.read_pairs(spark, f"{tmp_out}/kv", df.schema)
    assert [tuple(r) for r in back.orderBy("id").collect()] == [(i, v, v) for i, v in enumerate(values)]


def test_recommendations_carry_their_title_and_genres(spark, small):
    rows = ratings.describe_recommendations(spark, small).collect()
    movies = {m.movie_id: m for m in spark.read.parquet(f"{small}/movies.parquet").collect()}
    assert rows and len({(r.user_id, r.position) for r in rows}) == len(rows) == len({(r.user_id, r.movie_id) for r in rows})
    for r in rows:
        m = movies[r.movie_id]
        assert r.title == m.title and r.genres == [g for g in m.__fields__[m.__fields__.index("unknown"):] if m[g] == 1]
        assert abs(r.rating - r.score) <= 0.5
