"""Plain sequential Python models of the ledger rules, used as test oracles."""

from __future__ import annotations

OUTBOUND = {"sale", "adjustment", "transfer_out"}
INBOUND = {"purchase", "return", "transfer_in"}


def post(movements, opening, strict=False):
    """Guarded posting in id order. movements: dicts with movement_id, product_id,
    warehouse_id, movement_type, quantity. opening: {(p, w): quantity}.
    Returns (verdicts by id, final balances)."""
    bal = dict(opening)
    verdicts = {}
    seen = set()
    for m in sorted(movements, key=lambda r: r["movement_id"]):
        if m["movement_id"] in seen:
            continue
        seen.add(m["movement_id"])
        key = (m["product_id"], m["warehouse_id"])
        q = m["quantity"]
        b = bal.get(key, 0 if strict else None)
        out = m["movement_type"] in OUTBOUND
        if out and b is not None and b < q:
            verdicts[m["movement_id"]] = (False, b, b)
            bal[key] = b
            continue
        after = q if b is None else b + (q if m["movement_type"] in INBOUND else -q if out else 0)
        bal[key] = after
        verdicts[m["movement_id"]] = (True, b, after)
    return verdicts, bal


def transfer(transfers, balances):
    """Apply transfers in id order onto balances {(p, w): q}. Returns (verdicts, balances)."""
    bal = dict(balances)
    verdicts = {}
    for t in sorted(transfers, key=lambda r: r["transfer_id"]):
        p, f, to, q = t["product_id"], t["from_warehouse_id"], t["to_warehouse_id"], t["quantity"]
        src = bal.get((p, f))
        if src is not None and src < q:
            verdicts[t["transfer_id"]] = False
            continue
        bal[(p, f)] = q if src is None else src - q
        dst = bal.get((p, to))
        bal[(p, to)] = q if dst is None else dst + q
        verdicts[t["transfer_id"]] = True
    return verdicts, bal
