"""Plain-Python statements of the page, scoreboard and grid rules, used as
brute-force references for the Spark parsers (slow, one document at a time)."""

import csv
import html
import json
import re
from html.parser import HTMLParser


class _Tree(HTMLParser):
    VOID = {"meta", "br", "img", "input", "link", "hr", "source", "col", "area", "base", "wbr"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = {"tag": "root", "attrs": {}, "children": [], "parent": None}
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = {"tag": tag, "attrs": dict(attrs), "children": [], "parent": self.cur}
        self.cur["children"].append(node)
        if tag not in self.VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n["tag"] != tag:
            n = n["parent"]
        if n is not None and n["parent"] is not None:
            self.cur = n["parent"]

    def handle_data(self, data):
        self.cur["children"].append(data)


def _walk(n):
    for c in n["children"]:
        if isinstance(c, dict):
            yield c
            yield from _walk(c)


def _text(n):
    out = []
    for c in n["children"]:
        out.append(c if isinstance(c, str) else _text(c))
    return "".join(out)


def _has_class(n, cls):
    return cls in (n["attrs"].get("class") or "").split()


def parse_page(page: str):
    t = _Tree()
    t.feed(page)
    nodes = list(_walk(t.root))
    teams = [_text(n).strip() for n in nodes if n["tag"] == "h2" and _has_class(n, "ScoreCell__TeamName")]
    if len(teams) < 2:
        return {"n_team_names": len(teams)}
    recs = [_text(n).strip() for n in nodes if n["tag"] == "div" and _has_class(n, "Gamestrip__Record")]
    scores = [_text(n) for n in nodes if n["tag"] == "div" and _has_class(n, "Gamestrip__Score")]

    def rec(i):
        return recs[i].split(",")[0].strip() if len(recs) > i else ""

    def score(i):
        if len(scores) <= i:
            return None
        d = re.sub(r"[^0-9]", "", scores[i])
        return int(d) if d else None

    tables = [n for n in nodes if n["tag"] == "table" and n["attrs"].get("class") == "Table Table--align-center"]
    away, home = [None] * 9, [None] * 9
    if not tables:
        state = "pending"
    else:
        tb = tables[0]
        thead = next((c for c in _walk(tb) if c["tag"] == "thead"), None)
        tbody = next((c for c in _walk(tb) if c["tag"] == "tbody"), None)
        if thead is None or tbody is None:
            state = "missing"
        else:
            rows = [c for c in _walk(tbody) if c["tag"] == "tr"]
            if len(rows) < 2:
                state = "pending"
            else:
                state = "ok"
                hrow = next(c for c in _walk(thead) if c["tag"] == "tr")
                headers = [_text(c).strip() for c in _walk(hrow) if c["tag"] == "th"]
                cells = [[_text(c).strip() for c in _walk(r) if c["tag"] == "td"] for r in rows[:2]]
                for i in range(1, 10):
                    if str(i) not in headers:
                        continue
                    p = headers.index(str(i))
                    for side, arr in ((0, away), (1, home)):
                        if p < len(cells[side]):
                            v = cells[side][p]
                            arr[i - 1] = int(v) if re.fullmatch(r"[0-9]+", v) else 0
    return {
        "n_team_names": len(teams),
        "away_team": teams[0],
        "home_team": teams[1],
        "away_record": rec(0),
        "home_record": rec(1),
        "away_score": score(0),
        "home_score": score(1),
        "innings_state": state,
        "away_innings": away,
        "home_innings": home,
    }


def scoreboard_listing(body: str):
    """(reason, [(game_id, state), ...]) of one scoreboard body."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_json", []
    events = doc.get("events") if isinstance(doc, dict) else None
    if not isinstance(events, list):
        return "no_events", []
    out, seen = [], set()
    for e in events:
        if not isinstance(e, dict):
            continue
        gid = e.get("id")
        text = str(gid).strip() if gid is not None else ""
        if not re.fullmatch(r"[0-9]+", text):
            continue
        if int(text) in seen:
            continue
        seen.add(int(text))
        state = None
        comps = e.get("competitions")
        if isinstance(comps, list) and comps and isinstance(comps[0], dict):
            state = ((comps[0].get("status") or {}).get("type") or {}).get("state")
        out.append((int(text), state))
    return None, out


_HEADER = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\s+([0-9]{1,2})/([0-9]{1,2})$")


def grid_starts(body: str, season: int):
    import datetime as dt

    lines = body.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    header = next(csv.reader([lines[0]]))
    dates = {}
    for c, f in enumerate(header[1:], start=2):
        m = _HEADER.match(f.strip())
        if m:
            try:
                dates[c] = dt.date(season, int(m.group(2)), int(m.group(3)))
            except ValueError:
                pass
    rest = [l for l in lines[1:] if l.strip() != ""]
    out = []
    for b in range(len(rest) // 5):
        block = [next(csv.reader([l])) for l in rest[b * 5 : b * 5 + 5]]
        team = block[0][0].strip()

        def cell(line, c):
            v = block[line][c - 1].strip() if c - 1 < len(block[line]) else ""
            return v or None

        for c, d in dates.items():
            p = cell(0, c)
            if p is None or "(" not in p:
                continue
            if p.count("(") == 1:
                name, throws = p.split("(")[0].strip(), p.split("(")[1].replace(")", "").strip()
            else:
                name, throws = p, ""
            s = cell(2, c)
            record, era = "", None
            if s is not None and "ERA" in s:
                toks = s.replace("ERA", "").split()
                if len(toks) >= 2:
                    record = toks[0]
                    try:
                        era = float(toks[1])
                    except ValueError:
                        era = None
            out.append((b + 1, d, team, name, throws, record, era, cell(3, c), cell(4, c)))
    return out


def unescape(s: str) -> str:
    return html.unescape(s)
