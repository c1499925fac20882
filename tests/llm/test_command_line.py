from stationcast.llm import queries
from stationcast.llm.__main__ import main


def test_runs_query_by_name_and_saves_result(spark, tiny_dir, tmp_path):
    main(["benchmark_contamination", tiny_dir, "--save", str(tmp_path / "report")])
    assert (
        spark.read.parquet(str(tmp_path / "report")).count()
        == queries.read(spark, tiny_dir, "documents").count()
    )
