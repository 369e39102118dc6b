"""A brute-force, single-process model of the ingest rules, used as the
expected side of the tests.  It reads the same Parquet tables with pandas and
applies the rules row by row with Python's json module."""

from __future__ import annotations

import decimal
import json
import unicodedata
from collections import Counter
from datetime import datetime, timezone

import pandas as pd

CTRL = "".join(chr(c) for c in range(0x21))
INT64 = (-(2**63), 2**63 - 1)


def fold(s: str) -> str:
    return s.lower()


def is_int64(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool) and INT64[0] <= x <= INT64[1]


def parse_object(line: str):
    """The JSON object of a line, or None when the line is not exactly one object."""
    try:
        o = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def terms(folder: str, role: str) -> list[str]:
    t = load(folder, "watch_terms")
    out = {fold(x.strip(CTRL)) for x, r in zip(t["term"], t["role"]) if r == role and x is not None}
    return sorted(x for x in out if x)


def deliveries(folder: str, table: str = "post_feed", known: frozenset = frozenset()) -> list[dict]:
    """One dict per delivery_id that is not ``known``, cleaned; null values dropped."""
    f = load(folder, table)
    seen, out = set(known), []
    for d, r, a, v in zip(f["delivery_id"], f["run_id"], f["arrived_at"], f["value"]):
        if v is None or d in seen:
            continue
        seen.add(d)
        out.append({"delivery_id": int(d), "run_id": int(r), "arrived_at": pd.Timestamp(a), "value": v.strip(CTRL)})
    return out


def landed(folder: str, source: list[dict] | None = None) -> list[dict]:
    ph = terms(folder, "track")
    out = []
    for d in deliveries(folder) if source is None else source:
        o = parse_object(d["value"])
        if o is None or not isinstance(o.get("text"), str):
            continue
        if any(p in fold(o["text"]) for p in ph):
            d = dict(d, obj=o, text=o["text"], minute=d["arrived_at"].strftime("%Y-%m-%d-%H%M"))
            out.append(d)
    return out


def judged(folder: str, source: list[dict] | None = None) -> list[dict]:
    kw = terms(folder, "exclude")
    out = []
    for d in landed(folder, source):
        o = d["obj"]
        if "id" not in o or o["id"] is None:
            reason = "missing_id"
        elif not is_int64(o["id"]):
            reason = "malformed"
        else:
            reason = None
        hits = sorted(k for k in kw if k in fold(d["text"]))
        excluded = reason is None and bool(hits)
        u = o.get("user") if isinstance(o.get("user"), dict) else {}
        out.append(dict(d, id=o["id"] if reason is None else None, reason=reason, excluded=excluded,
                        kept=reason is None and not excluded, keywords=hits,
                        user_id=u.get("id") if is_int64(u.get("id")) else None,
                        screen_name=u.get("screen_name") if isinstance(u.get("screen_name"), str) else None,
                        lang=o.get("lang") if isinstance(o.get("lang"), str) else None))
    return out


def store(folder: str) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for d in judged(folder):
        if not d["kept"]:
            continue
        cur = best.get(d["id"])
        if cur is None or (d["arrived_at"], d["delivery_id"]) > (cur["arrived_at"], cur["delivery_id"]):
            best[d["id"]] = d
    return best


def utc(ts) -> datetime:
    return pd.Timestamp(ts).tz_convert("UTC").to_pydatetime() if pd.Timestamp(ts).tzinfo else \
        pd.Timestamp(ts).tz_localize("UTC").to_pydatetime().astimezone(timezone.utc)


# ---------------------------------------------------------------- expected rows per query

def _once(rows, key="delivery_id"):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def q_clean_raw_records(f):
    return [{k: d[k] for k in ("delivery_id", "run_id", "arrived_at", "value")} for d in deliveries(f)]


def q_track_phrases(f):
    ph = terms(f, "track")
    out = []
    for d in deliveries(f):
        o = parse_object(d["value"])
        if o is None or not isinstance(o.get("text"), str):
            continue
        hits = sorted(p for p in ph if p in fold(o["text"]))
        if hits:
            out.append({"delivery_id": d["delivery_id"], "text": o["text"], "phrases": hits})
    return out


def q_land_tracked_feed(f):
    return [{k: d[k] for k in ("delivery_id", "run_id", "arrived_at", "minute", "value")} for d in landed(f)]


def q_parse_posts_with_rejects(f):
    out = []
    for d in deliveries(f):
        line = d["value"]
        o = parse_object(line) if line else None
        idv = o.get("id") if o is not None else None
        tx = o.get("text") if o is not None else None
        if line == "":
            reason = "missing_id"
        elif o is None:
            reason = "malformed"
        elif idv is None:
            reason = "missing_id"
        elif not is_int64(idv):
            reason = "malformed"
        elif tx is None:
            reason = "missing_text"
        elif isinstance(tx, (dict, list, bool)):
            reason = "malformed"
        else:
            reason = None
        text = tx if isinstance(tx, str) else (json.dumps(tx) if isinstance(tx, (int, float)) and not isinstance(tx, bool) else None)
        out.append({"delivery_id": d["delivery_id"], "id": idv if is_int64(idv) else None, "text": text, "reason": reason})
    return out


def q_exclude_keywords(f):
    kw = terms(f, "exclude")
    return [{"delivery_id": d["delivery_id"], "id": d["obj"].get("id") if is_int64(d["obj"].get("id")) else None,
             "text": d["text"]} for d in landed(f) if not any(k in fold(d["text"]) for k in kw)]


STORE_COLS = ("id", "text", "user_id", "screen_name", "lang", "delivery_id", "arrived_at", "value")


def q_store(f):
    return [{k: d[k] for k in STORE_COLS} for d in store(f).values()]


def q_quarantine_rejects(f):
    return [{k: d[k] for k in ("delivery_id", "run_id", "arrived_at", "value", "reason")} for d in judged(f) if d["reason"]]


def q_excluded_posts(f):
    return [{"delivery_id": d["delivery_id"], "id": d["id"], "text": d["text"], "keywords": d["keywords"]}
            for d in judged(f) if d["excluded"]]


def q_latest_post_per_id(f):
    by_del = {d["delivery_id"]: d for d in deliveries(f)}
    best, versions = {}, {}
    for p in q_parse_posts_with_rejects(f):
        if p["reason"] is not None:
            continue
        d = by_del[p["delivery_id"]]
        versions[p["id"]] = versions.get(p["id"], 0) + 1
        cur = best.get(p["id"])
        if cur is None or (d["arrived_at"], d["delivery_id"]) > (cur["arrived_at"], cur["delivery_id"]):
            best[p["id"]] = {"id": p["id"], "delivery_id": d["delivery_id"], "arrived_at": d["arrived_at"], "text": p["text"]}
    return [dict(v, versions=versions[k]) for k, v in best.items()]


def q_total_received(f):
    return [{"total_received": len(landed(f))}]


def q_session_received(f):
    runs = load(f, "collector_runs")
    lan = landed(f)
    return [{"run_id": int(r), "received": sum(1 for d in lan if d["run_id"] == r)} for r in runs["run_id"]]


def q_unique_stored(f):
    return [{"unique_stored": len(store(f))}]


def q_store_reconcile(f):
    agg = {}
    for d in judged(f):
        if d["reason"]:
            continue
        a = agg.setdefault(d["id"], {"id": d["id"], "landed": 0, "excluded": 0, "best": None})
        a["landed"] += 1
        a["excluded"] += d["excluded"]
        if d["kept"] and (a["best"] is None or (d["arrived_at"], d["delivery_id"]) > a["best"]):
            a["best"] = (d["arrived_at"], d["delivery_id"])
    return [{"id": a["id"], "landed": a["landed"], "excluded": a["excluded"], "stored": a["best"] is not None,
             "stored_delivery_id": a["best"][1] if a["best"] else None} for a in agg.values()]


def q_reject_summary(f):
    agg = {}
    for d in judged(f):
        if d["reason"]:
            a = agg.setdefault((d["minute"], d["reason"]), [0, d["delivery_id"]])
            a[0] += 1
            a[1] = min(a[1], d["delivery_id"])
    return [{"minute": m, "reason": r, "rejected": n, "sample_delivery_id": s} for (m, r), (n, s) in agg.items()]


def q_raw_log_search(f, needle="kv_fanfeed_bot"):
    return [{"delivery_id": d["delivery_id"], "id": d["obj"].get("id") if is_int64(d["obj"].get("id")) else None,
             "minute": d["minute"]} for d in landed(f) if needle in d["value"]]


def q_duplicate_deliveries(f):
    fe = load(f, "post_feed")
    groups = {}
    for row in zip(fe["delivery_id"], fe["run_id"], fe["arrived_at"], fe["value"]):
        groups.setdefault(row[0], []).append(row)
    return [{"delivery_id": int(k), "copies": len(v), "identical": len(set(v)) == 1} for k, v in groups.items() if len(v) > 1]


def q_top_redelivered_posts(f, k=20):
    st = store(f)
    cnt = {}
    for d in judged(f):
        if not d["reason"]:
            cnt[d["id"]] = cnt.get(d["id"], 0) + 1
    top = sorted(cnt.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [{"rank": i + 1, "id": a, "deliveries": n, "stored": a in st} for i, (a, n) in enumerate(top)]


def q_top_authors_stored(f, k=10):
    agg = {}
    for d in store(f).values():
        if d["user_id"] is None:
            continue
        a = agg.setdefault(d["user_id"], {"posts": 0, "last": None})
        a["posts"] += 1
        key = (d["arrived_at"], d["delivery_id"])
        if a["last"] is None or key > a["last"][0]:
            a["last"] = (key, d["screen_name"])
    top = sorted(agg.items(), key=lambda x: (-x[1]["posts"], x[0]))[:k]
    return [{"rank": i + 1, "user_id": u, "screen_name": a["last"][1], "posts": a["posts"]} for i, (u, a) in enumerate(top)]


def q_language_breakdown(f):
    agg = {}
    for d in judged(f):
        if d["reason"]:
            continue
        a = agg.setdefault(d["lang"], [0, 0, 0])
        a[0] += 1
        a[1] += d["excluded"]
    for d in store(f).values():
        agg.setdefault(d["lang"], [0, 0, 0])[2] += 1
    return [{"lang": k, "landed": a, "excluded": b, "stored": c} for k, (a, b, c) in agg.items()]


def q_keyword_hit_counts(f):
    kw = terms(f, "exclude")
    agg = {k: [0, 0, set()] for k in kw}
    for d in judged(f):
        if d["reason"]:
            continue
        for k in d["keywords"]:
            agg[k][0] += 1
            agg[k][1] += len(d["keywords"]) == 1
            agg[k][2].add(d["id"])
    return [{"keyword": k, "deliveries": a, "only_match": b, "distinct_ids": len(c)} for k, (a, b, c) in agg.items()]


def q_landing_minute_inventory(f):
    agg = {}
    for d in landed(f):
        a = agg.setdefault(d["minute"], {"lines": 0, "ids": set(), "first": d["arrived_at"], "last": d["arrived_at"], "bytes": 0})
        a["lines"] += 1
        if is_int64(d["obj"].get("id")):
            a["ids"].add(d["obj"]["id"])
        a["first"] = min(a["first"], d["arrived_at"])
        a["last"] = max(a["last"], d["arrived_at"])
        a["bytes"] += len(d["value"].encode("utf-8")) + 1
    return [{"minute": m, "lines": a["lines"], "distinct_ids": len(a["ids"]), "first_arrival": a["first"],
             "last_arrival": a["last"], "bytes": a["bytes"]} for m, a in agg.items()]


def q_raw_line_kinds_by_run(f):
    fe = load(f, "post_feed")
    seen, agg = set(), {}
    for d, r, v in zip(fe["delivery_id"], fe["run_id"], fe["value"]):
        if d in seen:
            continue
        seen.add(d)
        if v is None:
            k = "null"
        else:
            s = v.strip(CTRL)
            if s == "":
                k = "blank"
            else:
                try:
                    o = json.loads(s)
                    k = "post" if isinstance(o, dict) and ("id" in o or "text" in o) else ("notice" if isinstance(o, dict) else "not_object")
                except Exception:
                    k = "malformed"
        agg[(int(r), k)] = agg.get((int(r), k), 0) + 1
    return [{"run_id": r, "kind": k, "deliveries": n} for (r, k), n in agg.items()]


def q_kept_per_minute(f):
    agg = {}
    for d in judged(f):
        if d["kept"]:
            a = agg.setdefault(d["minute"], [0, set()])
            a[0] += 1
            a[1].add(d["id"])
    return [{"minute": m, "kept": a, "distinct_ids": len(b)} for m, (a, b) in agg.items()]


def q_author_windows(f):
    agg = {}
    for d in judged(f):
        if d["kept"]:
            ts = d["arrived_at"]
            w = ts.floor("300s")
            a = agg.setdefault((w, d["user_id"]), [0, set()])
            a[0] += 1
            a[1].add(d["id"])
    return [{"window_start": w, "user_id": u, "deliveries": a, "distinct_ids": len(b)} for (w, u), (a, b) in agg.items()]


def q_session_counts(f):
    agg = {}
    for d in landed(f):
        a = agg.setdefault(d["run_id"], [0, d["arrived_at"]])
        a[0] += 1
        a[1] = max(a[1], d["arrived_at"])
    return [{"run_id": r, "received": a, "last_arrival": b} for r, (a, b) in agg.items()]


def q_read_landing(f):
    return [{"minute": d["minute"], "value": d["value"]} for d in landed(f)]


def order(d):
    return d["arrived_at"], d["delivery_id"]


def kept(f):
    return sorted((d for d in judged(f) if d["kept"]), key=order)


def grouped(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), []).append(r)
    return out


def merged(f):
    """doc_key to (body, origin)."""
    s = load(f, "post_store")
    out = {k: (b, "existing") for k, b in zip(s["doc_key"], s["body"])}
    return out | {str(i): (d["value"], "feed") for i, d in store(f).items()}


def q_merged_store(f):
    return [{"doc_key": k, "body": b, "origin": o} for k, (b, o) in merged(f).items()]


def deletions(f):
    out = {}
    for d in deliveries(f):
        x = parse_object(d["value"]) or {}
        for name in ("delete", "status", "id"):
            x = x.get(name) if isinstance(x, dict) else None
        if is_int64(x):
            out.setdefault(x, []).append(d["arrived_at"])
    return out


def q_deleted_posts(f):
    m = merged(f)
    return [{"id": i, "notices": len(t), "last_notice_at": max(t), "origin": m[str(i)][1]} for i, t in deletions(f).items() if str(i) in m]


def q_purged_store(f):
    gone = {str(i) for i in deletions(f)}
    return [{"doc_key": k, "body": b} for k, (b, _) in merged(f).items() if k not in gone]


def q_redelivery_stats(f):
    out = []
    for i, ds in grouped((d for d in judged(f) if d["reason"] is None), lambda d: d["id"]).items():
        if len(ds) > 1:
            t = [d["arrived_at"] for d in ds]
            out.append({"id": i, "versions": len(ds), "first_arrival": min(t), "last_arrival": max(t), "runs": len({d["run_id"] for d in ds}),
                        "texts": len({d["text"] for d in ds}), "kept_versions": sum(d["kept"] for d in ds)})
    return out


def q_store_changes(f):
    seen, out = set(), {}
    for d in kept(f):
        out.setdefault(d["minute"], [0, 0])[d["id"] in seen] += 1
        seen.add(d["id"])
    return [{"minute": m, "inserted": a, "replaced": b} for m, (a, b) in out.items()]


def q_shadowed_updates(f):
    s, out = store(f), []
    for i, ds in grouped((d for d in judged(f) if d["excluded"]), lambda d: d["id"]).items():
        later = [d for d in ds if i in s and order(d) > order(s[i])]
        if later:
            out.append({"id": i, "stored_delivery_id": s[i]["delivery_id"], "latest_excluded_delivery_id": max(later, key=order)["delivery_id"],
                        "excluded_versions": len(later)})
    return out


def q_top_hashtags(f, k=20):
    n = {}
    for d in store(f).values():
        e = d["obj"].get("entities")
        tags = e.get("hashtags") if isinstance(e, dict) else None
        for t in {fold(h["text"]) for h in tags or [] if isinstance(h, dict) and isinstance(h.get("text"), str)}:
            n[t] = n.get(t, 0) + 1
    top = sorted(n.items(), key=lambda x: (-x[1], x[0].encode()))[:k]
    return [{"rank": r, "hashtag": t, "posts": c} for r, (t, c) in enumerate(top, 1)]


def q_retweets(f):
    s, by = store(f), {}
    for d in s.values():
        r = d["obj"].get("retweeted_status")
        if isinstance(r, dict) and is_int64(r.get("id")):
            by.setdefault(r["id"], []).append(d["arrived_at"])
    return [{"original_id": i, "reposts": len(t), "latest_repost_at": max(t), "in_store": i in s} for i, t in by.items()]


def q_phrase_hits(f):
    t = load(f, "watch_terms")
    entries = [fold(x.strip(CTRL)) for x, r in zip(t["term"], t["role"]) if r == "track" and x is not None]
    hits = [r["phrases"] for r in q_track_phrases(f)]
    return [{"phrase": p, "entries": entries.count(p), "deliveries": sum(p in h for h in hits), "only_match": sum(h == [p] for h in hits)}
            for p in terms(f, "track")]


def q_funnel(f):
    raw = load(f, "post_feed").drop_duplicates("delivery_id")
    j, first = judged(f), {}
    for d in kept(f):
        first.setdefault(d["id"], d["run_id"])
    out = []
    for run in load(f, "collector_runs")["run_id"]:
        mine = [d for d in j if d["run_id"] == run]
        of_run = raw[raw["run_id"] == run]
        out.append({"run_id": run, "deliveries": len(of_run), "cleaned": int(of_run["value"].notna().sum()), "landed": len(mine),
                    "rejected": sum(d["reason"] is not None for d in mine), "excluded": sum(d["excluded"] for d in mine),
                    "kept": sum(d["kept"] for d in mine), "new_ids": sum(r == run for r in first.values())})
    return out


def q_progress(f, seconds=30):
    rows = sorted(judged(f), key=order)
    out = []
    for w, ds in grouped(rows, lambda d: d["arrived_at"].floor(f"{seconds}s")).items():
        end = w + pd.Timedelta(seconds=seconds)
        until = [d for d in rows if d["arrived_at"] < end]
        run = ds[-1]["run_id"]
        out.append({"window_end": end, "run_id": run, "total_received": len(until), "session_received": sum(d["run_id"] == run for d in until),
                    "unique_stored": len({d["id"] for d in until if d["kept"]})})
    return out


def q_lifetime(f):
    prior = next((int(b) for k, (b, _) in merged(f).items() if k == "received_counter" and b.strip(CTRL).lstrip("+-").isdigit()), 0)
    posts = sum(k.lstrip("-").isdigit() and parse_object(b.strip(CTRL)) is not None for k, (b, _) in merged(f).items() if b is not None)
    total = len(landed(f))
    return [{"prior_received": prior, "total_received": total, "lifetime_received": prior + total, "stored_posts": posts}]


def q_store_growth(f):
    docs, by_run = set(load(f, "post_store")["doc_key"]), {}
    added = {}
    for d in kept(f):
        run = by_run.setdefault(d["run_id"], {"new": 0, "replaced": set()})
        key = str(d["id"])
        if key not in docs:
            docs.add(key)
            added[key] = d["run_id"]
            run["new"] += 1
        elif added.get(key) != d["run_id"]:
            run["replaced"].add(key)
        run["after"] = len(docs)
    return [{"run_id": r, "new_documents": by_run.get(r, {"new": 0})["new"], "replaced_documents": len(by_run.get(r, {}).get("replaced", ())),
             "documents_after": by_run.get(r, {}).get("after")} for r in load(f, "collector_runs")["run_id"]]


def q_backfill(f):
    late = judged(f, deliveries(f, "post_backfill", frozenset(load(f, "post_feed")["delivery_id"])))
    before, out = store(f), []
    for i, ds in grouped((d for d in late if d["kept"]), lambda d: d["id"]).items():
        old = before.get(i)
        new = max([*ds, *([old] if old else [])], key=order)
        out.append({"id": i, "backfilled": len(ds), "previous_delivery_id": old and old["delivery_id"], "stored_delivery_id": new["delivery_id"],
                    "stored_arrived_at": new["arrived_at"], "outcome": "inserted" if not old else "older" if new is old else "replaced"})
    return out


def q_history(f):
    out = []
    for i, ds in grouped(all_kept(f), lambda d: d["id"]).items():
        ds = sorted(ds, key=order)
        for d, later in zip(ds, [*ds[1:], None]):
            out.append({"id": i, "delivery_id": d["delivery_id"], "text": d["text"], "valid_from": d["arrived_at"],
                        "valid_to": later and later["arrived_at"]})
    return out


def at(obj, *names):
    for name in names:
        obj = obj.get(name) if isinstance(obj, dict) else None
    return obj


def q_archive(f):
    def integer(x, bits=64):
        return x if isinstance(x, int) and not isinstance(x, bool) and -2 ** (bits - 1) <= x < 2 ** (bits - 1) else None

    def string(x):
        return x if isinstance(x, str) else None

    out = []
    for d in landed(f):
        o = d["obj"]
        tags = at(o, "entities", "hashtags")
        big = integer(at(o, "metrics", "impression_id"), 126)
        out.append({"delivery_id": d["delivery_id"], "arrived_at": d["arrived_at"], "id": integer(o.get("id")), "text": string(o.get("text")),
                    "followers_count": integer(at(o, "user", "followers_count")), "full_text": string(at(o, "extended_tweet", "full_text")),
                    "hashtags": [t for t in (string(at(x, "text")) for x in tags) if t is not None] if isinstance(tags, list) else None,
                    "edits_remaining": integer(at(o, "edit_controls", "edits_remaining")),
                    "impression_id": None if big is None else decimal.Decimal(big)})
    return out


def all_kept(f):
    """Kept deliveries of the feed and, marked, of its backfill."""
    late = judged(f, deliveries(f, "post_backfill", frozenset(load(f, "post_feed")["delivery_id"])))
    return [{**d, "recovered": late} for ds, late in ((judged(f), False), (late, True)) for d in ds if d["kept"]]


def q_backfilled_store(f):
    out = []
    for i, ds in grouped(all_kept(f), lambda d: d["id"]).items():
        last = max(ds, key=order)
        out.append({"id": i, "kept_deliveries": len(ds), **{k: last[k] for k in ("delivery_id", "arrived_at", "text", "recovered")}})
    return out


def q_full_text(f):
    kw, best = terms(f, "exclude"), {}
    for d in kept(f):
        x = d["obj"].get("extended_tweet")
        full = x.get("full_text") if isinstance(x, dict) and isinstance(x.get("full_text"), str) else d["text"]
        if not any(k in fold(full) for k in kw):
            best[d["id"]] = {"id": d["id"], "delivery_id": d["delivery_id"], "arrived_at": d["arrived_at"], "full_text": full}
    return list(best.values())


def written_kind(x):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "number", type(None): "null"}
    return names[type(x)]


def q_schema_drift(f):
    by = {}
    for d in landed(f):
        for name, x in d["obj"].items():
            by.setdefault(name, []).append((d["arrived_at"], written_kind(x)))
    return [{"field": n, "lines": len(v), "first_seen": min(v)[0], "last_seen": max(v)[0], "json_types": sorted({k for _, k in v})}
            for n, v in by.items()]


def q_minute_logs(f):
    import hashlib

    out = []
    for (run, minute), ds in grouped(sorted(landed(f), key=order), lambda d: (d["run_id"], d["minute"])).items():
        data = "".join(d["value"] + "\n" for d in ds).encode()
        out.append({"run_id": run, "minute": minute, "lines": len(ds), "bytes": len(data), "sha256": hashlib.sha256(data).hexdigest()})
    return out


def q_live_monitor(f):
    ds = sorted(landed(f), key=order)
    run = ds[-1]["run_id"] if ds else None
    life = q_lifetime(f)[0]
    return [{"run_id": run, "session_received": sum(d["run_id"] == run for d in ds), "lifetime_received": life["lifetime_received"],
             "stored_posts": life["stored_posts"]}]


def q_arrival_lag(f):
    out = []
    for m, ds in grouped(kept(f), lambda d: d["minute"]).items():
        lags = []
        for d in ds:
            t = d["obj"].get("timestamp_ms")
            if is_int64(t) or isinstance(t, str) and t.isascii() and t.isdigit():
                at = d["arrived_at"]
                lags.append(((at.tz_localize("UTC") if at.tzinfo is None else at).value // 1000 - int(t) * 1000) / 1e6)
        out.append({"minute": m, "deliveries": len(ds), "with_lag": len(lags), "avg_lag_s": round(sum(lags) / len(lags), 3) if lags else None,
                    "max_lag_s": round(max(lags), 3) if lags else None})
    return out


def landed_with_recovered(f):
    """Landed deliveries of the feed and of its backfill."""
    return landed(f), landed(f, deliveries(f, "post_backfill", frozenset(load(f, "post_feed")["delivery_id"])))


def q_closed_minutes(f):
    live, late = landed_with_recovered(f)
    out = []
    for (run, minute), ds in grouped([*live, *late], lambda d: (d["run_id"], d["minute"])).items():
        behind = [d["delivery_id"] for d in live if d["run_id"] == run and d["minute"] > minute]
        closed_by = min(behind, default=None)
        own = [d["delivery_id"] for d in live if (d["run_id"], d["minute"]) == (run, minute)]
        out.append({"run_id": run, "minute": minute, "closed_by": closed_by, "lines": len(ds), "recovered_lines": len(ds) - len(own),
                    "late_lines": sum(closed_by is not None and i > closed_by for i in own)})
    return out


def q_names_in_logs(f):
    ds = landed(f)
    own = grouped((d for d in ds if isinstance(at(d["obj"], "user", "screen_name"), str)), lambda d: d["obj"]["user"]["screen_name"])
    return [{"name": n, "lines": sum(n in d["value"] for d in ds), "own_lines": len(mine)} for n, mine in own.items() if n]


def q_trailing_uniques(f):
    """Exact counts, which the estimates must come close to."""
    ds = kept(f)

    def unique(end, minutes):
        return len({d["id"] for d in ds if d["arrived_at"] < end and (minutes is None or d["arrived_at"] >= end - pd.Timedelta(minutes=minutes))})

    ends = {d["minute"]: d["arrived_at"].floor("min") + pd.Timedelta(minutes=1) for d in ds}
    return {m: (unique(end, 10), unique(end, 60), unique(end, None)) for m, end in ends.items()}


def has_word(text, keyword):
    """The keyword occurs with no letter or decimal digit beside it."""
    beside = [text[max(i - 1, 0):i] + text[i + len(keyword):i + len(keyword) + 1] for i in range(len(text)) if text.startswith(keyword, i)]
    return any(not any(unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" for c in sides) for sides in beside)


def q_replay(f):
    kw, new = terms(f, "exclude"), {}
    for d in sorted((d for d in judged(f) if d["reason"] is None), key=order):
        texts = [d["text"], at(d["obj"], "extended_tweet", "full_text")]
        if not any(isinstance(t, str) and has_word(fold(t), k) for t in texts for k in kw):
            new[d["id"]] = d["delivery_id"]
    old = {i: d["delivery_id"] for i, d in store(f).items()}
    return [{"id": i, "change": "added" if i not in old else "replaced" if i in new else "removed", "old_delivery_id": old.get(i),
             "new_delivery_id": new.get(i)} for i in old.keys() | new.keys() if old.get(i) != new.get(i)]


def q_stage_checks(f):
    stages = {"received": deliveries(f), "landed": landed(f), "quarantined": [d for d in judged(f) if d["reason"]],
              "excluded": [d for d in judged(f) if d["excluded"]], "kept": kept(f), "stored": list(store(f).values())}
    counts = {name: Counter(d["arrived_at"].strftime("%Y-%m-%d-%H%M") for d in ds) for name, ds in stages.items()}
    return [{"minute": minute, **{name: c[minute] for name, c in counts.items()}, "balanced": True} for minute in counts["received"]]
