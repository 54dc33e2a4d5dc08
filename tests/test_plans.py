"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io

import pytest

from bramble.plans import club, genes, news, prescribing, sightings


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "job",
    [
        news.top_terms_per_doc, news.news_tfidf, news.word_count_top, club.densest_latitude_range,
        club.seen_every_summit_on_map, club.completion_date_all_flowers, prescribing.rx_top_practices_per_period,
        sightings.key_violations, genes.gene_out_degree,
    ],
    ids=lambda f: f.__name__,
)
def test_relational_and_text_jobs_stay_in_the_jvm(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(op in text for op in PYTHON_OPERATORS)
    assert not any(op in text for op in PAIR_JOINS)


def test_dimension_filter_is_pushed_into_the_scan(spark, sf0001):
    text = plan_text(club.high_species_by_people(spark, sf0001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThan(elev,8250)" in line for line in pushed)
    # The person filter must wait for the latest version of each sighting:
    # pushing it into the scan would pick the latest of the matching rows only.
    assert not any("person" in line for line in pushed)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(club.sightings_per_class(spark, sf0001))
    features_schema = [line for line in text.splitlines() if "ReadSchema" in line and "class" in line]
    assert features_schema and all("elev" not in line and "latitude" not in line for line in features_schema)


def test_latest_version_reads_needed_columns_in_one_scan(spark, sf0001):
    text = plan_text(club.sightings_per_class(spark, sf0001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "sight_id" in line]
    assert len(scans) == 1 and "location" in scans[0] and "person" not in scans[0] and "name" not in scans[0]
    assert "Window" not in text


def test_top_k_per_group_trims_before_the_shuffle(spark, sf0001):
    text = plan_text(prescribing.rx_top_practices_per_period(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_vocabulary_is_broadcast_into_term_counts(spark, sf0001):
    text = plan_text(news.news_term_counts(spark, sf0001))
    assert "BroadcastHashJoin" in text


def test_places_of_flowers_are_not_collected_on_the_driver(spark, sf0001):
    assert "Broadcast" not in plan_text(sightings.isolated_flower_records(spark, sf0001))


def test_term_counts_are_not_shuffled_again(spark, sf0001):
    assert "Exchange hashpartitioning" not in plan_text(news.news_term_counts(spark, sf0001))
