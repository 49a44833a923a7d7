"""Groups of titles against distances computed in NumPy."""

import numpy as np
import pytest

from lendcast.ml.title_groups import grouped
from lendcast.plans import catalog_jobs
from tests.compare import duck_rows

TRAITS_SQL = r"""
WITH t AS (SELECT CAST(trim(bibnumber) AS BIGINT) AS b, 't' || lower(trim(itemtype)) AS trait FROM checkout_feed
           WHERE regexp_full_match(trim(bibnumber), '[0-9]+') AND itemtype IS NOT NULL
           UNION
           SELECT b, 's' || trim(h) FROM (SELECT CAST(trim(bibnumber) AS BIGINT) AS b, unnest(string_split(subjects, ', ')) AS h
           FROM checkout_feed WHERE regexp_full_match(trim(bibnumber), '[0-9]+')) WHERE trim(h) <> '')
SELECT b, list(trait) FROM t GROUP BY b
"""


def share_well_placed(traits, category, k):
    """Share of titles whose own group's mean is the nearest."""
    ids = sorted(traits)
    names = {t: i for i, t in enumerate(sorted({t for x in traits.values() for t in x}))}
    vectors = np.zeros((len(ids), len(names)))
    for row, i in enumerate(ids):
        vectors[row, [names[t] for t in traits[i]]] = len(traits[i]) ** -0.5
    own = np.array([category[i] for i in ids])
    used = sorted(set(own))
    centres = np.array([vectors[own == j].mean(axis=0) for j in used])
    distance = ((vectors[:, None, :] - centres[None]) ** 2).sum(axis=2) if len(ids) < 400 else \
        1 + (centres ** 2).sum(axis=1)[None] - 2 * vectors @ centres.T
    mine = distance[np.arange(len(ids)), np.searchsorted(used, own)]
    assert len(used) == min(k, len({tuple(sorted(x)) for x in traits.values()}))
    return (mine <= distance.min(axis=1) + 1e-9).mean()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_titles_lie_nearest_to_their_own_category(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    traits = dict(duck_rows(data_dir, TRAITS_SQL))
    found = catalog_jobs.subject_categories(spark, data_dir).collect()
    category = {r.item_bibnum: r.category for r in found}
    assert len(found) == len(category) and category.keys() == traits.keys()
    assert share_well_placed(traits, category, 20) >= 0.99


def test_few_and_repeated_vectors(spark):
    rows = [(i, ["a"] if i % 2 else ["a", "b"]) for i in range(50)] + [(50, ["c"]), (51, [])]
    titles = spark.createDataFrame(rows, "item_bibnum long, traits array<string>")
    category = dict(grouped(titles, k=5).collect())
    assert len(category) == 51 and len(set(category.values())) == 3
    assert share_well_placed({i: t for i, t in rows if t}, category, 5) == 1
    two = dict(grouped(titles, k=2).collect())
    assert set(two.values()) == {0, 1}
    assert grouped(titles.limit(0), k=5).count() == 0


def test_no_group_stays_empty(spark):
    # One large cloud of nearly equal titles and as many groups as there are different vectors.
    rows = [(i, [f"t{j}" for j in range(12) if j != i % 12]) for i in range(120)]
    titles = spark.createDataFrame(rows, "item_bibnum long, traits array<string>")
    assert share_well_placed(dict(rows), dict(grouped(titles, k=12).collect()), 12) == 1
    assert share_well_placed(dict(rows), dict(grouped(titles, k=7).collect()), 7) >= 0.99
