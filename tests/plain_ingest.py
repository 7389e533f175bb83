"""A plain-Python reading of landed match files, used as the brute-force check of the Spark ingest."""

from __future__ import annotations

import json

REQUIRED = ["dates", "teams", "match_type", "team_type", "venue", "gender", "season"]


def match_id(path: str) -> str:
    return path.split("/")[-1].split(".")[0]


def classify(path: str, body: str | None):
    """(status, reason, document) of one file."""
    if not path.endswith(".json"):
        return "ignored", None, None
    if body is None or body.strip() == "":
        return "invalid", "empty", None
    try:
        obj, _ = json.JSONDecoder().raw_decode(body.lstrip())
    except json.JSONDecodeError:
        return "invalid", "malformed", None
    if isinstance(obj, list):
        if len(obj) == 0 or not isinstance(obj[0], dict):
            return "invalid", "malformed", None
        if len(obj) >= 2:
            return "invalid", "multiple_objects", None
        obj = obj[0]
    if not isinstance(obj, dict):
        return "invalid", "malformed", None
    info = obj.get("info") or {}
    if any(info.get(k) is None for k in REQUIRED) or (info.get("toss") or {}).get("winner") is None:
        return "invalid", "missing_field", None
    people = ((info.get("registry") or {}).get("people")) or {}
    for inn in obj.get("innings") or []:
        for ov in inn.get("overs") or []:
            for d in ov.get("deliveries") or []:
                names = [d.get("batter"), d.get("bowler")]
                if d.get("batter") is None or d.get("bowler") is None:
                    return "invalid", "unknown_player", None
                ws = d.get("wickets") or []
                if ws:
                    names.append(ws[0].get("player_out"))
                    fs = ws[0].get("fielders") or []
                    if fs:
                        names.append(fs[0].get("name"))
                if any(n is not None and n not in people for n in names):
                    return "invalid", "unknown_player", None
    return "ok", None, obj


def flatten(mid: str, doc: dict) -> list[dict]:
    info = doc["info"]
    people = info["registry"]["people"]
    t1, t2 = info["teams"][0], info["teams"][1]
    start = sorted(info["dates"])[0]
    season = info["season"]
    meta = dict(match_id=mid, start_date=start, event_name=(info.get("event") or {}).get("name"),
                match_type=info["match_type"], team_type=info["team_type"], venue_name=info["venue"],
                city=info.get("city"), gender=info["gender"], total_overs=info.get("overs") or 0,
                season=season if isinstance(season, str) else json.dumps(season), toss=info["toss"]["winner"],
                team_1=t1, team_2=t2)
    rows = []
    for i, inn in enumerate(doc.get("innings") or []):
        for ov in inn.get("overs") or []:
            for b, d in enumerate(ov["deliveries"]):
                ws = d.get("wickets") or []
                w = ws[0] if ws else None
                fs = (w or {}).get("fielders") or []
                fname = fs[0].get("name") if fs else None
                rows.append(dict(
                    innings_number=i, batter_name=d["batter"], batter_team=inn["team"], batter_id=people[d["batter"]],
                    bowler_name=d["bowler"], bowler_team=t1 if t1 != inn["team"] else t2,
                    bowler_id=people[d["bowler"]], batter_runs=d["runs"]["batter"], extra_runs=d["runs"]["extras"],
                    total_runs=d["runs"]["total"], over_number=ov["over"], ball=b, is_wicket=1 if w else 0,
                    wicket_player_name=w["player_out"] if w else None,
                    wicket_player_id=people[w["player_out"]] if w and w.get("player_out") else None,
                    wicket_fielder_name=fname, wicket_fielder_id=people[fname] if fname else None,
                    wicket_kind=w["kind"] if w else None, **meta))
    return rows
