"""Whole runs give the same rows as the jobs they are made of."""

from supplyrisk.plans import jobs, runs


def test_report_pack_matches_single_jobs(spark, data_dir):
    source = f"{data_dir}/odd"
    shared = runs.analyst_datasets(jobs.records_of(spark, source), jobs.scores_of(spark, source))
    for name, df in shared.items():
        alone = getattr(jobs, name)(spark, source)
        assert [tuple(r) for r in df.collect()] == [tuple(r) for r in alone.collect()], name


def test_bi_datasets_match_single_jobs(spark, data_dir):
    source = f"{data_dir}/odd"
    wide = jobs.wide_of(spark, source)
    datasets = runs.bi_datasets(jobs.records_of(spark, source), jobs.scores_of(spark, source), wide)
    pairs = {"Full_Supply_Chain_Data": "enriched_records", "Country_Risk_Rollup": "country_rollup",
             "Material_Risk_View": "material_risk", "Risk_Scores_Summary": "risk_summary"}
    for dataset, job in pairs.items():
        got, expected = datasets[dataset], getattr(jobs, job)(spark, source)
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0, dataset
