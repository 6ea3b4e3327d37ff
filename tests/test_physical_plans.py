"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from itinera.plans import features, quality, reports, text


@pytest.fixture
def plan_of(spark, small_folder, capsys):
    def explain(query) -> str:
        query(spark, small_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.top_agencies_by_spend,
        reports.trip_details_corrected,
        reports.trip_payments,
        quality.check_foreign_keys,
        text.tag_and_lemmatize,
        text.top_words_by_agency,
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    plan_of, no_broadcast, query
):
    assert not re.search("Python|InArrow|Cartesian|Broadcast", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [text.clean_justifications_corrected, quality.check_domains, features.tfidf],
)
def test_row_wise_transformations_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(text.clean_justifications)
    assert (
        "ReadSchema: struct<row_id:bigint,urgente:string,justificativa_urgencia:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*urgente,SIM", plan)
    assert "cidade" not in "".join(
        re.findall("ReadSchema.*", plan_of(reports.top_agencies_by_spend))
    )


def test_text_is_cleaned_once_per_row(plan_of):
    assert plan_of(text.top_words_by_agency).count("[a-z]++") == 1
