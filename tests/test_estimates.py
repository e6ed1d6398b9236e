"""Tests comparing estimates with exact results and held-out ground truth."""

import random
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, when

from crashlake.estimates.audit import audit_sample
from crashlake.estimates.forecast import country_crash_forecast, forecast_yearly_crashes
from crashlake.estimates.head_counts import aboard_estimates, estimate_missing_aboard
from crashlake.estimates.outcomes import (
    estimate_unknown_severity,
    severity_chances,
    survival_chances,
    survivor_model,
)
from crashlake.estimates.segments import FEATURES, operator_segments
from crashlake.estimates.sketches import (
    QUANTILES,
    approx_distinct_members,
    approx_toll_quantiles,
    frequent_crash_locations,
)
from crashlake.estimates.themes import crash_cause_themes
from crashlake.sources.tables import read_table
from crashlake.specs import spec_sql
from crashlake.warehouse.curation import dated_crashes
from tests.support import make_input_df, report, run_sql, write_tables


@pytest.fixture(scope="module")
def truth(medium_dir):
    return run_sql(spec_sql("crashes"), medium_dir).to_pandas()


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_and_truth(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_sql(spec_sql("crashes"), data_dir).to_pandas()


def test_distinct_counts_are_within_five_percent(spark, data_and_truth):
    data_dir, crashes = data_and_truth
    estimates = approx_distinct_members(spark, data_dir).collect()
    assert len(estimates) == crashes.year.nunique() + crashes.decade.nunique() + 1
    for row in estimates:
        period_crashes = (
            crashes if row.level == "all" else crashes[crashes[row.level] == row.period]
        )
        assert row.n_crashes == len(period_crashes)
        for column in ("operator", "type", "location"):
            assert row[f"n_{column}s"] == pytest.approx(
                period_crashes[column].nunique(), rel=0.05, abs=2
            )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_and_truth):
    data_dir, crashes = data_and_truth
    counts = crashes.melt("aircraft_maker", ["aboard", "fatalities"], "measure").query(
        "value >= 0"
    )
    groups = dict(list(counts.groupby(["aircraft_maker", "measure"]).value))
    estimates = {
        (row.aircraft_maker, row.measure): row
        for row in approx_toll_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for group, values in groups.items():
        assert estimates[group].n_values == len(values)
        for name, quantile in QUANTILES.items():
            estimate = estimates[group][name]
            assert (values == estimate).any()
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )


def test_finds_frequent_locations_and_excludes_rare_ones(spark, data_and_truth):
    data_dir, crashes = data_and_truth
    counts = crashes.location[crashes.location != ""].value_counts()
    actual = {
        row.location: (row.n_crashes, row.n_total)
        for row in frequent_crash_locations(spark, data_dir).collect()
    }
    shares = counts / counts.sum()
    assert (
        set(shares[shares >= 0.002].index)
        <= actual.keys()
        <= set(shares[shares >= 0.001].index)
    )
    assert actual == {location: (counts[location], counts.sum()) for location in actual}


def test_audit_sample_takes_one_percent_of_each_stratum(spark, data_and_truth):
    data_dir, crashes = data_and_truth
    sample = audit_sample(spark, data_dir).toPandas()
    strata = ["decade", "crash_severity"]
    stratum_sizes = crashes.groupby(strata).size()
    assert (
        sample.groupby(strata).report_id.nunique().to_dict()
        == np.ceil(stratum_sizes / 100).to_dict()
    )
    assert sample.groupby(strata).weight.sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    assert len(sample.merge(crashes, on=["report_id", *strata])) == len(sample)


def test_survivor_model_meets_minimum_auc_on_holdout(spark, medium_dir, truth):
    scored = survivor_model(spark, medium_dir).toPandas()
    holdout = truth[truth.plausible & (truth.year >= 2000)]
    assert sorted(zip(scored.report_id, scored.had_survivors)) == sorted(
        zip(holdout.report_id, holdout.survivors > 0)
    )
    positive_ranks = scored.probability.rank()[scored.had_survivors]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored) - len(positive_ranks)
    )
    assert auc >= 0.7


def test_model_scores_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert survivor_model(session, odd_dir).collect()


def test_severity_log_loss_beats_class_prior_baseline(spark, medium_dir, truth):
    scored = estimate_unknown_severity(spark, medium_dir).toPandas()
    unknown = scored[scored.role == "unknown"]
    holdout = scored[scored.role == "holdout"]
    assert sorted(unknown.report_id) == sorted(truth.report_id[truth.fatalities.isna()])
    assert sorted(holdout.report_id) == sorted(
        truth.report_id[truth.plausible & (truth.report_id % 5 == 0)]
    )
    priors = truth.crash_severity[
        truth.plausible & (truth.report_id % 5 != 0)
    ].value_counts(normalize=True)
    true_class_probs = [
        row[f"p_{row['true_severity'].lower()}"] for row in holdout.to_dict("records")
    ]
    assert (
        -np.log(true_class_probs).mean()
        <= 0.9 * -np.log(holdout.true_severity.map(priors)).mean()
    )


def test_aboard_estimates_beat_median_baseline(spark, medium_dir, truth):
    estimates = estimate_missing_aboard(spark, medium_dir).toPandas()
    train_mask = (truth.aboard > 0) & (truth.report_id % 5 != 0)
    assert sorted(estimates.report_id) == sorted(truth.report_id[~train_mask])
    holdout = estimates[estimates.role == "holdout"]
    baseline_mae = (holdout.aboard - truth.aboard[train_mask].median()).abs().mean()
    assert (holdout.aboard - holdout.estimate).abs().mean() <= 0.5 * baseline_mae


def test_edge_case_reports_produce_valid_estimates(contrary_spark, odd_dir):
    assert (
        survivor_model(contrary_spark, odd_dir)
        .toPandas()
        .probability.between(0, 1)
        .tolist()
        == [True] * 3
    )
    probabilities = (
        estimate_unknown_severity(contrary_spark, odd_dir).toPandas().filter(like="p_")
    )
    assert (probabilities > 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-6
    )
    assert (
        estimate_missing_aboard(contrary_spark, odd_dir).toPandas().estimate >= 1
    ).all()
    assert (
        country_crash_forecast(contrary_spark, odd_dir).toPandas().predicted >= 0
    ).all()
    assert operator_segments(contrary_spark, odd_dir).toPandas().segment.tolist() == [0]


@pytest.mark.parametrize(
    "model, is_scored, outcome, altered_text, prediction",
    [
        (survival_chances, "date LIKE '%/2___'", "fatalities", "0", "probability"),
        (severity_chances, "report_id % 5 = 0", "fatalities", "0", "p_high"),
        (aboard_estimates, "report_id % 5 = 0", "aboard", "999", "estimate"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_dir, model, is_scored, outcome, altered_text, prediction
):
    reports_df = read_table(spark, small_dir, "crash_reports")
    altered_df = reports_df.withColumn(
        outcome, when(expr(is_scored), altered_text).otherwise(col(outcome))
    )
    original, altered = (
        {row.report_id: row[prediction] for row in model(dated_crashes(df)).collect()}
        for df in (reports_df, altered_df)
    )
    assert original and original == pytest.approx(
        {report_id: altered[report_id] for report_id in original}, abs=1e-4
    )


def test_operators_form_five_segments_with_low_within_cluster_variance(
    spark, medium_dir, truth
):
    operators = (
        operator_segments(spark, medium_dir)
        .toPandas()
        .set_index("operator")
        .sort_index()
    )
    crashes = (
        truth[truth.plausible]
        .assign(log_aboard=lambda df: np.log(df.aboard))
        .groupby("operator")
    )
    expected = (
        crashes[["year", "log_aboard"]]
        .mean()
        .assign(share=crashes.fatalities.sum() / crashes.aboard.sum())
    )
    features = operators[list(FEATURES)]
    assert np.allclose(features, expected[crashes.size() >= 5])
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(operators.segment).transform("mean")
    assert set(operators.segment) == set(range(5))
    assert (
        np.square(residuals.to_numpy()).sum() <= np.square(scaled.to_numpy()).sum() / 2
    )


def test_backtest_error_is_comparable_to_trailing_mean_baseline(
    spark, medium_dir, truth
):
    forecasts = country_crash_forecast(spark, medium_dir).toPandas()
    last_year = truth.year.max()
    countries = set(truth.country.dropna()) - {""}
    years = range(last_year - 4, last_year + 6)
    assert sorted(zip(forecasts.country, forecasts.year)) == [
        (c, year) for c in sorted(countries) for year in years
    ]
    assert forecasts.actual.isna().equals(forecasts.year > last_year)
    backtest = forecasts.dropna()
    counts = truth.groupby(["country", "year"]).size().to_dict()
    assert backtest.actual.tolist() == [
        counts.get(key, 0) for key in zip(backtest.country, backtest.year)
    ]
    trailing_means = (
        truth[truth.year.between(last_year - 14, last_year - 5)]
        .groupby("country")
        .size()
        / 10
    )
    baseline_sse = np.square(
        backtest.country.map(trailing_means).fillna(0) - backtest.actual
    ).sum()
    assert np.square(backtest.predicted - backtest.actual).sum() <= 1.2 * baseline_sse


def test_recent_level_shift_affects_forecast_but_not_backtest(spark):
    years = [
        year for year in range(1990, 2010) for _ in range(30 if year >= 2005 else 2)
    ]
    reports_df = make_input_df(
        spark,
        "crash_reports",
        [report(i, date=f"01/01/{year}") for i, year in enumerate(years)],
    )
    predicted = {
        row.year: row.predicted
        for row in forecast_yearly_crashes(dated_crashes(reports_df)).collect()
    }
    assert [predicted[year] for year in range(2005, 2010)] == pytest.approx([2] * 5)
    assert predicted[2010] > 20


@pytest.mark.parametrize(
    "template, n_rare_words",
    [
        ("Crashed on approach. {}.", 0),
        ("{}. Crashed on approach.", 0),
        ("{}", 0),
        ("{}. Crashed on approach.", 30),
    ],
)
def test_themes_recover_known_causes_regardless_of_text_position(
    spark, tmp_path, template, n_rare_words
):
    # Synthetic summaries: keywords sampled from one of three causes, with optional boilerplate and 6,000 one-off words.
    keywords = {
        "engine": ["engine", "oil", "piston", "seized", "gearbox"],
        "weather": ["storm", "hail", "fog", "gusts", "squall"],
        "fire": ["fire", "smoke", "wiring", "flames", "burned"],
    }
    cause_counts = {
        (1950, "engine"): 60,
        (1950, "weather"): 40,
        (1990, "weather"): 25,
        (1990, "fire"): 75,
    }
    rng = random.Random(0)
    rare_words = map("".join, product("qxzjkvw", repeat=5))

    def make_summary(cause):
        return template.format(
            " ".join(
                [*rng.sample(keywords[cause], 3), *islice(rare_words, n_rare_words)]
            )
        )

    crashes = [
        (decade, cause)
        for (decade, cause), n_crashes in cause_counts.items()
        for _ in range(n_crashes)
    ]
    reports = [
        report(i, date=f"01/01/{decade}", summary=make_summary(cause))
        for i, (decade, cause) in enumerate(crashes)
    ]
    if "approach" in template:
        keywords["boilerplate"] = ["crashed", "approach"]
        cause_counts |= {(1950, "boilerplate"): 100, (1990, "boilerplate"): 100}
    themes = crash_cause_themes(
        spark, write_tables(tmp_path, crash_reports=reports)
    ).collect()
    assert {
        (row.decade, frozenset(row.theme.split())): (row.n_crashes, row.share)
        for row in themes
    } == {
        (decade, frozenset(keywords[cause])): (n, n / 100)
        for (decade, cause), n in cause_counts.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        approx_toll_quantiles,
        audit_sample,
        country_crash_forecast,
        crash_cause_themes,
        estimate_missing_aboard,
        estimate_unknown_severity,
        frequent_crash_locations,
        operator_segments,
        survivor_model,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
