from gridshade.llm import __main__ as command_line


def test_runs_query_by_name(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "texts")
    args = command_line.parse_args(
        ["page_texts", "--tables", sample_dir, "--output", output_path]
    )
    command_line.run(spark, args)
    non_empty_df = spark.read.parquet(output_path).filter("n_chars > 0")
    assert (
        non_empty_df.count()
        == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )
