"""Plain-Python statements of the posting rules, used as a brute-force check of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\Z")
MISSING = object()


def parse_date(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        ms = int(v)
    elif isinstance(v, str) and v.isascii() and v.isdigit():
        if len(v) > 18:
            return None
        ms = int(v)
    elif isinstance(v, str):
        m = ISO.match(v)
        if not m:
            return None
        date, hm, sec, zone = m.groups()
        sec = sec or ":00"
        if "." in sec:
            whole, frac = sec.split(".")
            sec = whole + "." + (frac + "000000")[:6]
        else:
            sec += ".000000"
        zone = "+00:00" if zone in (None, "Z") else zone
        try:
            t = dt.datetime.strptime(f"{date}T{hm or '00:00'}{sec}{zone}", "%Y-%m-%dT%H:%M:%S.%f%z")
        except ValueError:
            return None
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    else:
        return None
    if abs(ms) > 253402300799999:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def text(v):
    """A JSON value as the text Spark's variant cast gives for scalars."""
    if v is MISSING or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def get(obj, *path):
    cur = obj
    for key in path:
        if isinstance(key, int):
            if not isinstance(cur, list) or len(cur) <= key:
                return MISSING
            cur = cur[key]
        else:
            if not isinstance(cur, dict) or key not in cur:
                return MISSING
            cur = cur[key]
    return cur


def postings(table_dir: str):
    """(payload_id, platform, company_code, fetched_at, position, posting dict) of readable payloads, once per id."""
    rows = pq.read_table(f"{table_dir}/payloads.parquet").to_pylist()
    seen = set()
    for r in rows:
        if r["payload_id"] in seen:
            continue
        seen.add(r["payload_id"])
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if r["platform"] in ("Ashby", "Greenhouse", "Workable"):
            arr = body.get("jobs") if isinstance(body, dict) else None
        elif r["platform"] in ("Lever", "Rippling"):
            arr = body
        else:
            arr = None
        if not isinstance(arr, list):
            continue
        for i, p in enumerate(arr):
            if isinstance(p, dict):
                yield r["payload_id"], r["platform"], r["company_code"], r["fetched_at"], i, p


ID = {"Ashby": "id", "Greenhouse": "id", "Lever": "id", "Rippling": "uuid"}
TITLE = {"Ashby": "title", "Greenhouse": "title", "Lever": "text", "Workable": "title", "Rippling": "name"}
URL = {"Ashby": "jobUrl", "Greenhouse": "absolute_url", "Lever": "hostedUrl", "Workable": "url", "Rippling": "url"}
DATE = {"Ashby": "publishedAt", "Greenhouse": "updated_at", "Lever": "createdAt", "Workable": "published_on"}


def reason(platform, p):
    if platform in ID and get(p, ID[platform]) in (MISSING, None):
        return "missing platform_job_id"
    if get(p, TITLE[platform]) in (MISSING, None):
        return "missing title"
    if get(p, URL[platform]) in (MISSING, None):
        return "missing url"
    if platform in DATE:
        d = get(p, DATE[platform])
        if d is not MISSING and parse_date(d) is None:
            return "bad date"
    return None


def default(v, d):
    return d if v is MISSING else text(v)


def canonical(platform, p):
    """Canonical fields except Rippling's description (which needs the page)."""
    comp_text = None
    if platform == "Ashby" and get(p, "shouldDisplayCompensationOnJobPostings") is True:
        comp_text = text(get(p, "compensation", "compensationTierSummary"))
    try:
        comp = int(comp_text.strip()) if comp_text is not None else -1
        if not -(2**31) <= comp < 2**31:
            comp = -1
    except ValueError:
        comp = -1
    if platform == "Ashby":
        emp = get(p, "employmentType")
        emp = "FT" if emp is MISSING or emp == "FullTime" else text(emp)
        loc = default(get(p, "location"), "")
        desc = default(get(p, "descriptionHtml"), "")
        pid = text(get(p, "id"))
    elif platform == "Greenhouse":
        emp, pid = "FT", text(get(p, "id"))
        lo = get(p, "location")
        loc = default(get(lo, "name"), "") if isinstance(lo, dict) else ""
        desc = default(get(p, "content"), "")
    elif platform == "Lever":
        emp, pid = "FT", text(get(p, "id"))
        cat = get(p, "categories")
        loc = default(get(cat, "location"), "") if isinstance(cat, dict) else ""
        desc = default(get(p, "descriptionPlain"), "")
    elif platform == "Workable":
        emp = get(p, "employment_type")
        emp = "FT" if emp is MISSING or emp == "Full-time" else text(emp)
        pid = default(get(p, "shortcode"), "")
        first = get(p, "locations", 0)
        loc = default(get(first, "location"), "") if first not in (MISSING, None) else ""
        desc = default(get(p, "description"), "")
    else:
        emp, pid, desc = "FT", text(get(p, "uuid")), None
        loc = text(get(p, "workLocation", "label"))
    date = parse_date(get(p, DATE[platform])) if platform in DATE else None
    return (pid, text(get(p, TITLE[platform])), loc, emp, desc, date, comp, comp_text, text(get(p, URL[platform])))


# ---------------------------------------------------------------- filters and loading
import sys
import unicodedata

_SPACE_CHARS = "".join(
    chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp")
)
WS = re.compile("[\t-\r\x1c-\x1f\x85" + re.escape(_SPACE_CHARS) + "]+")
TAG = re.compile(r"<[^>\n]*>")
SCRIPT_STYLE = re.compile(r"<script[^>]*>.*?</script>|<style[^>]*>.*?</style>", re.I | re.S)
ROLES = ("software engineer", "ai engineer", "machine learning engineer", "backend engineer", "data scientist", "data engineer")


def clean_html(s):
    if s is None or s == "":
        return ""
    return WS.sub(" ", TAG.sub(" ", s)).strip(" ")


def page_text(html):
    return clean_html(None if html is None else SCRIPT_STYLE.sub("", html))


def load(table_dir, name):
    return pq.read_table(f"{table_dir}/{name}.parquet").to_pylist()


def classifier(table_dir, code="US"):
    verdicts = {r["location"]: r["country_code"] for r in load(table_dir, "location_verdicts")}
    places = {r["place"]: r["country_code"] for r in load(table_dir, "gazetteer")}

    def ok(x):
        if x is None:
            return False
        if x in verdicts:
            return verdicts[x] == code
        if "remote" in x.lower() and ("United States" in x or code in x):
            return True
        low = x.lower()
        for cand in [low.strip(" ")] + [p.strip(" ") for p in reversed(low.split(","))]:
            if cand in places:
                return places[cand] == code
        return False

    return ok


def passes_filters(platform, p, ok):
    title = text(get(p, TITLE[platform]))
    if title is None or not any(r in title.lower() for r in ROLES):
        return False
    if platform in ("Ashby", "Workable"):
        e = text(get(p, "employmentType" if platform == "Ashby" else "employment_type"))
        if not (e is None or e == "" or e == ("FullTime" if platform == "Ashby" else "Full-time")):
            return False
    elif platform == "Lever":
        c = text(get(p, "categories", "commitment"))
        if not (c is None or "Full-time" in c):
            return False
    elif any(w in title.lower() for w in ("intern", "contract", "temporary")):
        return False
    if platform == "Ashby":
        return ok(text(get(p, "location"))) or ok(text(get(p, "address", "postalAddress", "addressCountry")))
    if platform == "Greenhouse":
        lo = get(p, "location")
        if isinstance(lo, dict) and isinstance(lo.get("name"), str):
            return ok(lo["name"])
        return True
    if platform == "Lever":
        return text(get(p, "country")) == "US"
    if platform == "Workable":
        return text(get(p, "locations", 0, "countryCode")) == "US" or ok(text(get(p, "country")))
    return ok(text(get(p, "workLocation", "label")))


def normalized(table_dir):
    """(payload_id, position, platform, company_code, fetched_at, canonical fields) of kept, valid postings."""
    ok = classifier(table_dir)
    pages = {}
    for r in load(table_dir, "posting_pages"):
        if r["url"] is None:
            continue
        prev = pages.get(r["url"])
        if prev is None or r["fetched_at"] > prev[0]:
            pages[r["url"]] = (r["fetched_at"], r["html"])
    out = {}
    for pid, plat, code, fetched, pos, p in postings(table_dir):
        if plat not in TITLE or not passes_filters(plat, p, ok) or reason(plat, p) is not None:
            continue
        c = list(canonical(plat, p))
        if plat == "Rippling":
            url = text(get(p, "url"))
            c[4] = page_text(pages[url][1]) if url in pages else ""
        out[(pid, pos)] = (pid, pos, plat, code, fetched, *c)
    return list(out.values())


def new_jobs(table_dir, as_of=dt.datetime(2026, 3, 30)):
    companies = {(r["name"], r["platform"]): r["id"] for r in load(table_dir, "companies")}
    stored = {(r["company_id"], r["platform_job_id"]) for r in load(table_dir, "jobs")}
    best = {}
    for pid, pos, plat, code, fetched, pjid, title, loc, emp, _desc, date, comp, comp_text, url in normalized(table_dir):
        cid = companies.get((code, plat), ("new", code, plat))
        key = (cid, pjid)
        if key in stored:
            continue
        order = (fetched, pid, pos)
        row = (cid, pjid, title, "IDK" if emp is None else emp, loc, as_of if date is None else date, comp, comp_text, url, -1.0)
        if key not in best or order < best[key][0]:
            best[key] = (order, row)
    return [row for _o, row in best.values()]


def location_texts(platform, p):
    fields = {
        "Ashby": [("location",), ("address", "postalAddress", "addressCountry")],
        "Greenhouse": [("location", "name")],
        "Workable": [("country",)],
        "Rippling": [("workLocation", "label")],
    }.get(platform, [])
    found = [text(get(p, *f)) for f in fields]
    return [t for t in found if t is not None and t != ""]


def decide(table_dir, code="US"):
    """text -> (source, country) by the verdict, remote and gazetteer rules."""
    verdicts = {r["location"]: r["country_code"] for r in load(table_dir, "location_verdicts")}
    places = {r["place"]: r["country_code"] for r in load(table_dir, "gazetteer")}

    def rule(x):
        if x in verdicts:
            return "verdict", verdicts[x]
        if "remote" in x.lower() and ("United States" in x or code in x):
            return "remote", code
        low = x.lower()
        for cand in [low.strip(" ")] + [q.strip(" ") for q in reversed(low.split(","))]:
            if cand in places:
                return "gazetteer", places[cand]
        return "none", None

    return rule


def norm_ts(v):
    """A timestamp as naive UTC."""
    if v is not None and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def posting_ids_by_fetch(table_dir: str):
    """(platform, company_code, fetched_at, payload_id, posting ids) of every readable fetch, once per payload id."""
    listed = {}
    for pid, platform, _, _, _, p in postings(table_dir):
        found = get(p, "shortcode") if platform == "Workable" else get(p, ID[platform])
        listed.setdefault(pid, set()).add("" if platform == "Workable" and found is MISSING else text(found))
    seen = set()
    for r in pq.read_table(f"{table_dir}/payloads.parquet").to_pylist():
        if r["payload_id"] in seen or r["status"] != 200 or r["body"] is None:
            continue
        seen.add(r["payload_id"])
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if r["platform"] not in ("Lever", "Rippling"):
            body = body.get("jobs") if isinstance(body, dict) else None
        if isinstance(body, list):
            yield r["platform"], r["company_code"], r["fetched_at"], r["payload_id"], listed.get(r["payload_id"], set())
