"""Property tests: single-batch backfills and out-of-order merges match sequential snapshot loads."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.awkward_rows import JULY_RUN_TIMES
from tests.support import make_df, sorted_rows
from vivier import schemas
from vivier.operators.upsert import (
    merge_snapshots,
    merge_incoming_offers,
    upsert_offers,
)
from vivier.scratch import stage

# One column that an upsert updates (salaire) and one that it preserves (type_contrat).
VALUES = st.tuples(
    st.sampled_from([None, "", "x", "y"]), st.sampled_from([None, "CDD", "MIS"])
)
STORED_OFFERS = st.dictionaries(st.sampled_from(["1", "2", "3"]), VALUES)
SNAPSHOT_LINES = st.dictionaries(
    st.tuples(st.sampled_from(JULY_RUN_TIMES[1:4]), st.integers(-2, 5)),
    st.tuples(st.sampled_from([None, " ", "01", "1", "2", "4"]), VALUES),
    min_size=8,
)
LINE_COLUMNS = ("run_ts", "line_no", "id_offre", "salaire", "type_contrat")
OFFER_COLUMNS = ("id_offre", "salaire", "type_contrat", "date_insertion")


def upsert_sequentially(existing: dict, lines: dict) -> list[tuple]:
    table = {key: (*values, JULY_RUN_TIMES[0]) for key, values in existing.items()}
    for run_ts in JULY_RUN_TIMES[1:4]:
        latest_by_key = dict(
            lines[position] for position in sorted(lines) if position[0] == run_ts
        )
        for key, (pay, contract) in latest_by_key.items():
            if key and key.strip():
                table[key] = (
                    (pay, *table[key][1:]) if key in table else (pay, contract, run_ts)
                )
    return sorted((key, *values) for key, values in table.items())


@settings(max_examples=6, deadline=None, database=None, phases=[Phase.generate])
@given(stored=STORED_OFFERS, lines=SNAPSHOT_LINES, rng=st.randoms())
def test_upsert_is_order_independent_and_ignores_duplicates(spark, stored, lines, rng):
    def to_df(schema, columns, rows):
        return make_df(
            spark, schema, [dict(zip(columns, row, strict=True)) for row in rows]
        )

    offers = to_df(
        schemas.TRACKED_OFFERS,
        OFFER_COLUMNS,
        [(key, *stored[key], JULY_RUN_TIMES[0]) for key in stored],
    )
    incoming = [
        (*position, key, *values) for position, (key, values) in lines.items()
    ] * 2
    rng.shuffle(incoming)
    expected = upsert_sequentially(stored, lines)

    backfilled = upsert_offers(
        offers, merge_snapshots(to_df(schemas.SNAPSHOTS, LINE_COLUMNS, incoming))
    )
    assert sorted_rows(backfilled.select(*OFFER_COLUMNS)) == expected

    for batch in (incoming[::2], incoming[1::2]):
        merged = merge_incoming_offers(
            offers, merge_snapshots(to_df(schemas.SNAPSHOTS, LINE_COLUMNS, batch))
        )
        offers = stage(merged, "test")
    assert sorted_rows(offers.select(*OFFER_COLUMNS)) == expected
