"""The table-writing jobs produce their tables (written to a fresh temporary
folder of the test)."""

from thermoscope.plans import countries, local, pairs


def test_page_jobs_write_their_tables(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "pages")
    yearly = local.local_climate_yearly(spark, data_dir, out_dir=out)
    labels = [r.label for r in yearly.select("label").distinct().limit(2).collect()]
    pairs.city_pair_comparison(spark, data_dir, [tuple(labels)], out_dir=out)
    countries.country_comparison(spark, data_dir, out_dir=out)
    cities = yearly.select("label").distinct().count()
    assert spark.read.parquet(f"{out}/city_kpis").count() == spark.read.parquet(f"{out}/city_briefing").count() == cities
    for name in ("city_pair_comparison", "compare_monthly", "compare_daily", "country_comparison", "country_kpis"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0, name


def test_country_page_from_csv_finds_columns_by_name(spark, tmp_path):
    """A made-up file with awkward names, an empty temperature and an invalid date."""
    (tmp_path / "in.csv").write_text(
        'Note,Country,AverageTemperature,dt\n"a, ""b""", Île ,1.5,2000-01-01\n,"Two\nlines, ""x""",,2000-01-01\n'
        'x, Île ,2.5,2000-02-01\nx, Île ,9,2000-02-31\n', encoding="utf-8")
    rows = countries.country_page_from_csv(spark, str(tmp_path / "in.csv"), out_dir=str(tmp_path / "out")).collect()
    assert {tuple(r) for r in rows} == {(" Île ", 2000, 2.0), ('Two\nlines, "x"', 2000, None)}
    assert spark.read.parquet(str(tmp_path / "out" / "country_quarantine")).count() == 1
    assert spark.read.parquet(str(tmp_path / "out" / "country_kpis")).first().hottest == " Île "
