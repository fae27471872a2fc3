"""Workflow replay: fold each document's action log into its current state, flagging moves the workflow forbids.

A document's history is short and bounded, so it is gathered per document
(``sort_array(collect_list(...))``) and folded with ``aggregate`` against the
transition table, held as a constant map keyed by 'state|action|role'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workflow transitions per document type: (state, action, role, next state). The first state listed is the initial one.
WORKFLOWS = {
    "Support Ticket": (
        "Open",
        [
            ("Open", "Start Progress", "Support Agent", "In Progress"),
            ("In Progress", "Resolve", "Support Agent", "Resolved"),
            ("In Progress", "Escalate", "Support Agent", "Escalated"),
            ("Escalated", "Reassign", "Distributor Admin", "In Progress"),
        ],
    ),
    "Territory Exception Request": (
        "Pending",
        [
            ("Pending", "Approve", "Territory Manager", "Approved"),
            ("Pending", "Reject", "Territory Manager", "Rejected"),
        ],
    ),
    "Trade Scheme": (
        "Draft",
        [
            ("Draft", "Submit for Review", "Supplier", "Pending Platform Review"),
            ("Pending Platform Review", "Approve", "System Manager", "Published"),
            ("Pending Platform Review", "Reject", "System Manager", "Rejected"),
            ("Rejected", "Revise", "Supplier", "Draft"),
        ],
    ),
}


def _transition_map() -> F.Column:
    pairs = []
    for doctype, (_, moves) in WORKFLOWS.items():
        for state, action, role, nxt in moves:
            pairs += [F.lit(f"{doctype}|{state}|{action}|{role}"), F.lit(nxt)]
    return F.create_map(*pairs)


def _initial_state() -> F.Column:
    out = None
    for doctype, (initial, _) in WORKFLOWS.items():
        cond = F.col("doctype") == doctype
        out = F.when(cond, F.lit(initial)) if out is None else out.when(cond, F.lit(initial))
    return out


def replay_workflows(logs: DataFrame) -> DataFrame:
    """Current state per document from its action log (doctype, document, seq, action, role).

    Actions apply in ``seq`` order from the workflow's initial state. A move
    the workflow does not allow (wrong state, action or role) leaves the state
    unchanged and is counted; the first one is reported.
    """
    moves = _transition_map()
    history = logs.groupBy("doctype", "document").agg(
        F.sort_array(F.collect_list(F.struct("seq", "action", "role"))).alias("history")
    )
    start = F.struct(
        _initial_state().alias("state"),
        F.lit(0).alias("illegal"),
        F.lit(None).cast("string").alias("first_illegal"),
    )

    def step(acc, move):
        key = F.concat_ws("|", F.col("doctype"), acc["state"], move["action"], move["role"])
        nxt = moves[key]
        bad = nxt.isNull()
        return F.struct(
            F.coalesce(nxt, acc["state"]).alias("state"),
            (acc["illegal"] + F.when(bad, 1).otherwise(0)).alias("illegal"),
            F.when(acc["first_illegal"].isNull() & bad,
                   F.concat_ws(" ", acc["state"], F.lit("->"), move["action"], F.lit("by"), move["role"]))
            .otherwise(acc["first_illegal"]).alias("first_illegal"),
        )

    folded = history.select("doctype", "document", F.size("history").alias("actions"),
                            F.aggregate("history", start, step).alias("r"))
    return folded.select(
        "doctype", "document", F.col("r.state").alias("state"), F.col("actions").cast("int").alias("actions"),
        F.col("r.illegal").cast("int").alias("illegal_moves"), F.col("r.first_illegal").alias("first_illegal"),
    )
