"""Live seller scores follow the review that the staging rule chooses, whatever arrives when."""

from __future__ import annotations

import os

from fixtures import five_orders
from bazaarflow.plans.model import Staged
from bazaarflow.streaming import scores

HEADER = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp"]


def arrive(folder: str, name: str, rows: list[dict], header: list[str] = HEADER) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        for row in [dict(zip(header, header)), *rows]:
            out.write(",".join('"' + str(row.get(c, "")) + '"' for c in header) + "\n")


def review(number: str, order: str, score: object, answered: str) -> dict:
    # made-up comment; its line break must not end the record
    return {"review_id": number, "order_id": order, "review_score": score, "review_comment_message": "so\nso", "review_answer_timestamp": answered}


def test_later_choices_replace_earlier_scores(spark, scratch_dir):
    incoming, root = f"{scratch_dir}/incoming", f"{scratch_dir}/scores"
    scores.store_delivered_lines(Staged.from_raw(five_orders(spark)), root)

    def after(name: str, rows: list[dict], header: list[str] = HEADER) -> dict:
        arrive(incoming, name, rows, header)
        scores.run_live_seller_scores(spark, incoming, root, f"{scratch_dir}/checkpoint").awaitTermination()
        return {r["seller_id"]: (r["scored_lines"], r["avg_review_score"]) for r in scores.read_live_seller_scores(spark, root).collect()}

    first = [review("r1", "o1", 2, "2018-01-12"), review("r2", "o2", 5, "2018-03-07"), review("r3", "o5", 1, "2018-03-28")]
    # o5 isn't delivered
    assert after("a.csv", first) == {"s1": (2, 3.5), "s2": (1, 2.0)}
    # an older answer loses, a newer one wins; the columns stand in another order
    second = [review("r4", "o2", 1, "2018-03-01"), review("r5", "o1", 4, "2018-01-14")]
    assert after("b.csv", second, HEADER[::-1]) == {"s1": (2, 4.5), "s2": (1, 4.0)}
    assert after("again.csv", first) == {"s1": (2, 4.5), "s2": (1, 4.0)}
    # a missing answer time ranks above all, also with a missing score
    assert after("c.csv", [review("r6", "o1", "", "")]) == {"s1": (1, 5.0)}


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    scores.store_delivered_lines(Staged.from_raw(five_orders(spark)), scratch_dir)
    arrive(f"{scratch_dir}/in", "a.csv", [review("r1", "o1", 2, "2018-01-12")])
    arrive(f"{scratch_dir}/in", "b.csv", [review("r2", "o1", 4, "2018-01-14")])
    for batch, name in ((0, "a"), (1, "b"), (1, "b")):
        scores.update_scores(spark, [f"{scratch_dir}/in/{name}.csv"], batch, scratch_dir)
    found = scores.read_live_seller_scores(spark, scratch_dir).collect()
    assert {tuple(r) for r in found} == {("s1", 1, 4.0), ("s2", 1, 4.0)}
