"""Validate models and approximate aggregates against brute-force results or by accuracy on held-out data."""

import math
from collections import defaultdict
from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.support.comparing import assert_same_rows
from tests.support.frames import make_df
from tests.support.workbooks import quarter_end, format_quarter
from yieldgap.models import families, forecast_bias, peers
from yieldgap.models.mixes import sector_mixes
from yieldgap.queries import analysis, file_ledger, modelling
from yieldgap.schemas import ACTUALS, ESTIMATES, SECTORS
from yieldgap.sources.dataset import read_table, read_tables


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def filter_displayed_sectors(sectors):
    return sectors[~sectors.is_index & ~sectors.sector.str.contains("Real_Estate")]


def compute_sector_mixes(sectors):
    rows = filter_displayed_sectors(sectors.toPandas())
    totals = rows[rows.op_eps > 0].pivot_table(
        "op_eps", "index_id", "sector", "sum", fill_value=0
    )
    return totals.div(totals.sum(axis=1), axis=0)


def make_sectors_df(spark, mixes: list[dict[str, float]]):
    rows = [
        (f"i{n:04d}", name, value)
        for n, mix in enumerate(mixes)
        for name, value in mix.items()
    ]
    return make_df(
        spark, SECTORS, "index_id sector op_eps", rows, yr=2024, is_index=False
    )


def generate_random_mixes(count, num_sectors, copies=0, own=4):
    rng = Random(num_sectors)
    mixes = [
        {f"s{n}": rng.random() for n in rng.sample(range(num_sectors), own)}
        for _ in range(count)
    ]
    return mixes + mixes[:1] * copies


def assert_nearest_peers(result, mixes):
    result = result.toPandas().sort_values("peer_rank").groupby("index_id")
    assert set(result.groups) == set(mixes.index)
    for index_id, rows in result:
        distances = np.sqrt(((mixes - mixes.loc[index_id]) ** 2).sum(axis=1)).drop(
            index_id
        )
        assert (
            list(rows.peer_rank) == list(range(1, len(rows) + 1))
            and rows.peer_id.is_unique
        )
        assert list(rows.distance) == pytest.approx(
            list(distances[rows.peer_id]), abs=1e-12
        )
        assert list(rows.distance) == pytest.approx(
            list(distances.nsmallest(5)), abs=1e-9
        )


def test_peers_match_brute_force_nearest_neighbors(spark, data_dir):
    assert_nearest_peers(
        modelling.index_peers(spark, data_dir),
        compute_sector_mixes(read_table(spark, data_dir, "sectors")),
    )


@pytest.mark.parametrize(
    ("count", "names", "own", "cell_size"),
    [
        (200, 5, 4, 40),
        (200, 60, 4, 40),
        (200, 5000, 4, 40),
        (3000, 10, 10, 200),
        (3000, 300, 10, 200),
    ],
)
def test_peer_recall_reaches_90_percent_across_cells_and_with_duplicates(
    spark, count, names, own, cell_size
):
    sectors = make_sectors_df(
        spark, generate_random_mixes(count, names, copies=100, own=own)
    )
    mixes = compute_sector_mixes(sectors)
    result = peers.find_nearest_peers(sectors, cell_size=cell_size).toPandas()
    src, dst = (
        mixes.index.get_indexer(result[column]) for column in ("index_id", "peer_id")
    )
    assert (
        len(set(zip(src, dst))) == len(result) == 5 * len(mixes) and (src != dst).all()
    )
    assert np.allclose(
        result.distance,
        np.linalg.norm(mixes.values[src] - mixes.values[dst], axis=1),
        0,
        1e-12,
    )
    sq_norms = (mixes.values**2).sum(axis=1)
    kth_sq_distance = np.sort(
        sq_norms + sq_norms[:, None] - 2 * mixes.values @ mixes.values.T
    )[:, 5]
    assert (result.distance**2 <= kth_sq_distance[src] + 1e-9).mean() >= 0.9


@pytest.mark.parametrize(
    ("names", "own", "lists", "cell_size"), [(60, 10, 10, 40), (100, 30, 2, 2048)]
)
def test_peers_are_found_across_deep_splits_and_outside_top_sectors(
    spark, names, own, lists, cell_size
):
    sectors = make_sectors_df(spark, generate_random_mixes(1500, names, own=own))
    mixes = compute_sector_mixes(sectors)
    result = peers.find_nearest_peers(
        sectors, lists=lists, cell_size=cell_size
    ).toPandas()
    assert (
        len(result.drop_duplicates(["index_id", "peer_id"]))
        == len(result)
        == 5 * len(mixes)
    )
    sq_norms = (mixes.values**2).sum(axis=1)
    kth_sq_distance = np.sort(
        sq_norms + sq_norms[:, None] - 2 * mixes.values @ mixes.values.T
    )[:, 5]
    recall = (
        result.distance**2
        <= kth_sq_distance[mixes.index.get_indexer(result.index_id)] + 1e-9
    ).mean()
    assert recall >= 0.9


def test_peer_search_respects_cell_size_and_warns_at_pass_limit(spark, monkeypatch):
    max_cell_sizes, original_cells = [], peers.cells

    def cells_spy(*args):
        members = original_cells(*args)
        max_cell_sizes.append(
            members.groupBy("cell").count().agg(F.max("count")).first()[0]
        )
        return members

    monkeypatch.setattr(peers, "cells", cells_spy)
    with pytest.warns(UserWarning, match=r"recall of 0\.\d\d"):
        result = peers.find_nearest_peers(
            make_sectors_df(spark, generate_random_mixes(600, 60, own=20)),
            5,
            1,
            12,
            most_passes=2,
        )
    assert (
        len(max_cell_sizes) == 2
        and max(max_cell_sizes) <= 12
        and result.count() == 5 * 600
    )


def test_two_hop_peers_are_deduplicated_and_hubs_get_no_extra_candidates(spark):
    sectors = make_sectors_df(spark, generate_random_mixes(40, 8))
    rng = Random(1)
    mixes = compute_sector_mixes(sectors)
    ids = list(mixes.index)
    neighbors = {src: {ids[0], *rng.sample(ids, 3)} - {src} for src in ids}
    edges = [(src, peer) for src in ids for peer in neighbors[src]]
    two_hop_pairs = {
        (src, dst)
        for src, peer in edges
        for dst in neighbors[peer] - neighbors[src] - {src}
    }
    result = peers.find_two_hop_peers(
        spark.createDataFrame(edges, "index_id string, peer_id string"),
        sector_mixes(sectors),
    )
    assert_same_rows(
        result,
        [
            (src, dst, math.dist(mixes.loc[src], mixes.loc[dst]))
            for src, dst in two_hop_pairs
        ],
    )


def test_single_eligible_index_has_no_peers(spark):
    assert peers.find_nearest_peers(
        make_sectors_df(spark, [{"s": 1.0}, {"s": -1.0}])
    ).isEmpty()


def assert_valid_clusters(members, mixes, num_clusters):
    """Validate cluster assignments and return the ratio of within-cluster variance to total variance."""
    members = members.toPandas().set_index("index_id").sort_index()
    assert list(members.index) == list(mixes.index)
    centroids = mixes.groupby(members.cluster_id).mean()
    assert list(centroids.index) == sorted(
        min(ids) for ids in members.groupby("cluster_id").groups.values()
    )
    assert len(centroids) == num_clusters
    assigned_distances = np.linalg.norm(
        mixes.values - centroids.loc[members.cluster_id].values, axis=1
    )
    assert list(members.distance) == pytest.approx(list(assigned_distances), abs=1e-9)
    nearest_distances = np.linalg.norm(
        mixes.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.95
    return (assigned_distances**2).sum() / max(
        ((mixes - mixes.mean()).values ** 2).sum(), 1e-9
    )


def test_clusters_explain_at_least_half_of_the_variance(spark, data_dir):
    mixes = compute_sector_mixes(read_table(spark, data_dir, "sectors"))
    assert (
        assert_valid_clusters(modelling.sector_mix_clusters(spark, data_dir), mixes, 8)
        <= 0.5
    )


@pytest.mark.parametrize(
    ("distinct", "names", "count"), [(1, 5, 1), (3, 5, 3), (8, 5, 8), (60, 400, 8)]
)
def test_cluster_count_is_distinct_mix_count_capped_at_eight(
    spark, distinct, names, count
):
    sectors = make_sectors_df(spark, generate_random_mixes(distinct, names, copies=30))
    result = families.cluster_sector_mixes(sectors)
    assert_valid_clusters(result.members, compute_sector_mixes(sectors), count)
    totals = result.means.groupBy("cluster_id", "size").agg(F.sum("mean_share"))
    assert_same_rows(
        totals,
        [(*row, 1.0) for row in result.members.groupBy("cluster_id").count().collect()],
    )


@pytest.mark.parametrize(("common", "rare", "own"), [(96, 64, 3), (0, 3000, 20)])
def test_clustering_uses_exact_mixes_with_high_sector_cardinality(
    spark, common, rare, own
):
    common_weights = {f"common{n}": 0.001 for n in range(common)}
    sectors = make_sectors_df(
        spark,
        [mix | common_weights for mix in generate_random_mixes(400, rare, own=own)],
    )
    assert_valid_clusters(
        families.cluster_sector_mixes(sectors).members, compute_sector_mixes(sectors), 8
    )


@pytest.mark.parametrize(("distinct", "copies"), [(2, 1), (5, 1), (7, 3), (9, 1)])
def test_clustering_handles_few_indices_with_dense_mixes(spark, distinct, copies):
    rng = Random(distinct)
    sectors = make_sectors_df(
        spark,
        [{f"s{n}": rng.random() for n in range(10)} for _ in range(distinct)] * copies,
    )
    assert_valid_clusters(
        families.cluster_sector_mixes(sectors).members,
        compute_sector_mixes(sectors),
        min(distinct, 8),
    )


def test_empty_k_means_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        families, "_k_means", lambda points, _: points.withColumn("family", lit(0))
    )
    sectors = make_sectors_df(spark, generate_random_mixes(3, 5) * 2)
    assert_valid_clusters(
        families.cluster_sector_mixes(sectors).members, compute_sector_mixes(sectors), 3
    )


def test_dendrogram_matches_reference_average_linkage(spark, data_dir):
    expected = []
    for index_id, rows in table(data_dir, "sectors").groupby("index_id"):
        rate = rows[rows.is_index].set_index("yr").real_int_rate.dropna()
        rows = rows[rows.yr.isin(rate.index) & ~rows.sector.str.contains("Real_Estate")]
        series = rows.pivot(index="yr", columns="sector", values="op_pe").assign(
            **{"real int rate": rate}
        )
        corr = series.loc[:, series.nunique() > 1].corr()
        distances = {
            (a, b): np.linalg.norm(corr[a].values - corr[b].values)
            for a in corr
            for b in corr
        }
        clusters = {} if corr.isna().any(axis=None) else {name: [name] for name in corr}
        for merge_no in range(1, len(clusters)):
            pairs = combinations(sorted(clusters), 2)
            heights = {
                (a, b): np.mean(
                    [distances[x, y] for x in clusters[a] for y in clusters[b]]
                )
                for a, b in pairs
            }
            a, b = min(heights, key=lambda pair: (round(heights[pair], 6), pair))
            clusters[a] += clusters.pop(b)
            expected.append(
                (index_id, merge_no, a, b, float(heights[a, b]), len(clusters[a]))
            )
    assert expected
    assert_same_rows(modelling.sector_dendrogram(spark, data_dir), expected)


def assert_quantiles(result: dict, values: dict, probabilities):
    assert set(result) == set(values)
    for key, (count, *estimates) in result.items():
        sorted_values = sorted(values[key])
        assert count == len(sorted_values)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            low = math.floor((probability - 0.01) * count)
            high = math.ceil((probability + 0.01) * count)
            assert (
                sorted_values[max(low, 1) - 1]
                <= estimate
                <= sorted_values[min(high, count) - 1]
            )


def test_premium_quantile_rank_error_is_within_one_percent(spark, data_dir):
    actuals = table(data_dir, "actuals").query("price != 0")
    premiums = (
        actuals.rep_eps_12m / actuals.price * 100 - actuals.real_int_rate
    ).dropna()
    result = {
        row[0]: row[1:] for row in analysis.premium_quantiles(spark, data_dir).collect()
    }
    assert_quantiles(
        result, dict(list(premiums.groupby(actuals.yr_qtr))), [0.1, 0.5, 0.9]
    )


def test_sector_quartile_rank_error_is_within_one_percent(spark, data_dir):
    values = defaultdict(list)
    for row in (
        filter_displayed_sectors(table(data_dir, "sectors"))
        .dropna(subset="op_pe")
        .itertuples()
    ):
        for period in (str(row.yr), "all"):
            values[row.sector, period].append(row.op_pe)
    result = {
        row[:2]: row[2:]
        for row in analysis.sector_pe_quantiles(spark, data_dir).collect()
    }
    assert_quantiles(result, values, [0.25, 0.5, 0.75])


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    arrivals_by_period = defaultdict(list)
    for row in table(data_dir, "file_arrivals").itertuples():
        if row.file_name.startswith("index-eps") and row.file_name.endswith(".xlsx"):
            for period in (
                format_quarter(row.arrived_at),
                str(row.arrived_at.year),
                "all",
            ):
                arrivals_by_period[period].append(row)
    result = file_ledger.inbox_distinct_counts(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["period"] for row in result) == sorted(arrivals_by_period)
    for row in result:
        arrivals = arrivals_by_period[row["period"]]
        assert row["indices"] == pytest.approx(
            len({a.index_id for a in arrivals}), rel=0.05
        )
        assert row["files"] == pytest.approx(
            len({(a.index_id, a.file_name) for a in arrivals}), rel=0.05
        )
        assert row["last_arrived_at"] == max(a.arrived_at for a in arrivals)


def test_forecast_correction_reduces_mae_on_held_out_vintages(spark, sample_dir):
    result = modelling.forecast_correction_model(spark, sample_dir).toPandas()
    holdout = table(sample_dir, "estimates").query(
        "op_eps.notna() and yr_qtr >= vintage >= '2023-Q1'"
    )
    assert len(result) == len(holdout) and np.isfinite(result.predicted).all()
    assert (result.predicted - result.actual).abs().mean() < 0.7 * (
        result.forecast - result.actual
    ).abs().mean()


def test_predict_misses_ranks_misses_above_hits_and_reports_auc(
    spark, sample_dir, tmp_path
):
    scored = forecast_bias.predict_misses(
        *read_tables(spark, sample_dir, "estimates", "actuals"), str(tmp_path)
    )
    probabilities = scored.rows.toPandas().groupby("missed").miss_probability
    auc = (
        probabilities.get_group(True).values[:, None]
        > probabilities.get_group(False).values
    ).mean()
    assert auc > 0.7
    assert scored.metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert (tmp_path / "metrics.json").exists() and (tmp_path / "model").exists()


@pytest.mark.parametrize(
    "model", [forecast_bias.correct_forecasts, forecast_bias.predict_misses]
)
def test_predictions_have_no_data_leakage_from_current_or_later_quarters(
    spark, odd_dir, tmp_path, model
):
    estimates, actuals = read_tables(spark, odd_dir, "estimates", "actuals")
    perturbed_estimates = estimates.withColumn(
        "op_eps", expr("if(vintage > '2023-Q2', op_eps * 3, op_eps)")
    )
    perturbed_actuals = actuals.withColumn(
        "op_eps", expr("if(yr_qtr >= '2023-Q2', -op_eps, op_eps)")
    )
    baseline_df, perturbed_df = (
        model(*tables, str(tmp_path / name))
        .rows.where("vintage <= '2023-Q2'")
        .drop("actual", "missed")
        for name, tables in {
            "one": (estimates, actuals),
            "other": (perturbed_estimates, perturbed_actuals),
        }.items()
    )
    assert baseline_df.count() == baseline_df.dropna().count() > 0
    assert_same_rows(baseline_df, perturbed_df, tolerance=1e-6)


def test_models_return_neutral_predictions_without_training_data(spark, tmp_path):
    quarters = [format_quarter(quarter_end(date(2023, 1, 1), n)) for n in range(2)]
    estimates = make_df(
        spark, ESTIMATES, "vintage yr_qtr op_eps", zip(quarters, quarters, [5.0, 0.0])
    )
    actuals = make_df(spark, ACTUALS, "yr_qtr", [])
    corrected = forecast_bias.correct_forecasts(
        estimates, actuals, str(tmp_path / "one")
    ).rows
    assert_same_rows(corrected.select("predicted"), [(5.0,), (0.0,)])
    misses = forecast_bias.predict_misses(
        estimates, actuals, str(tmp_path / "other")
    ).rows
    assert_same_rows(misses.select("miss_probability"), [(0.5,), (0.5,)])


def test_models_fit_two_examples_with_identical_features(spark, tmp_path):
    rows = [
        (index_id, quarter, quarter)
        for index_id in "ab"
        for quarter in ("2022-Q4", "2023-Q1")
    ]
    estimates = make_df(spark, ESTIMATES, "index_id vintage yr_qtr", rows, op_eps=10.0)
    actuals = make_df(
        spark, ACTUALS, "index_id op_eps", [("a", 9.4), ("b", 10.2)], yr_qtr="2022-Q4"
    )
    corrected = forecast_bias.correct_forecasts(
        estimates, actuals, str(tmp_path / "one")
    ).rows
    assert_same_rows(corrected.select("predicted"), [(9.8,), (9.8,)], tolerance=1e-4)
    misses = forecast_bias.predict_misses(
        estimates, actuals, str(tmp_path / "other")
    ).rows
    assert_same_rows(
        misses.select("miss_probability"), [(0.5,), (0.5,)], tolerance=1e-4
    )
