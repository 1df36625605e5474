"""Brute-force, row-at-a-time Python statements of what the jobs return.

They read the Parquet tables with pyarrow and follow each job's rules literally with the
standard library, so the Spark jobs can be compared with an independent version on small
folders. They are slow by design and used only by the tests.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import unquote_plus, urljoin

import pyarrow.parquet as pq

WS = re.compile(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$")
INT = re.compile(r"^-?[0-9]+$")
NUM = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$")
PN = "pasarnusa"
BL = "belanjaku"
PN_HOST = "https://www.pasarnusa.example/"
PN_CAT = "https://www.pasarnusa.example/p/"
BL_PRODUCT = "https://www.belanjaku.example/backend/product-detail/products/"
BL_SEARCH = "https://www.belanjaku.example/backend/search/products"
CAP = {PN: 6000, BL: 800}
PAGE = {PN: 60, BL: 40}
PAGE_CAP = {PN: 100, BL: 20}
M = 10_000_000


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def unique_by(rs, key):
    seen, out = set(), []
    for r in rs:
        k = r[key]
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def captures(folder):
    return unique_by(rows(folder, "captures"), "page_key")


def strip(s):
    return WS.sub("", s) if s is not None else None


def pairs_hook(p):
    return p


def load_obj(text):
    """A JSON object as a list of (key, value) pairs in order, or None."""
    if text is None:
        return None
    try:
        v = json.loads(text, object_pairs_hook=lambda p: _Obj(p))
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, _Obj) else None


class _Obj:
    """A JSON object as its (key, value) pairs in document order."""

    def __init__(self, pairs=()):
        self.pairs = list(pairs)

    def __iter__(self):
        return iter(self.pairs)

    def __len__(self):
        return len(self.pairs)

    def get(self, k, default=None):
        for kk, vv in self:
            if kk == k:
                return vv
        return default

    def has(self, k):
        return any(kk == k for kk, _ in self)


def loads(text):
    try:
        return json.loads(text, object_pairs_hook=lambda p: _Obj(p))
    except (ValueError, RecursionError, TypeError):
        return _BAD


_BAD = object()


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(to_plain(v), separators=(",", ":"), ensure_ascii=False)


def to_plain(v):
    if isinstance(v, _Obj):
        return {k: to_plain(x) for k, x in v}
    if isinstance(v, list):
        return [to_plain(x) for x in v]
    return v


def decode(value, keys):
    s = strip(value)
    if s.startswith("{"):
        o = load_obj(s)
        if o is not None:
            for k in keys:
                if o.has(k):
                    return as_text(o.get(k))
            return None
    return s if s != "" else None


def int_of(v):
    """JSON integer or text holding one."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT.match(v):
        return int(v)
    return None


def trunc_of(v):
    """Number or numeric text truncated toward zero."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    if isinstance(v, str):
        if INT.match(v):
            return int(v)
        if NUM.match(v):
            from decimal import Decimal
            return int(Decimal(v))
    return None


def num_of(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM.match(v):
        return float(v)
    return None


def price_text(t):
    if t is None:
        return None
    r = t.replace("Rp", "").replace(".", "")
    return int(r) if re.fullmatch(r"[0-9]+", r) else None


# Queue ---------------------------------------------------------------------------------

def decode_queue_entries(folder):
    return [(r["seq"], r["queue"], r["run_id"], decode(r["value"], ("url", "category_slug")))
            for r in rows(folder, "queue_entries")]


def product_requests(folder, queues):
    out = []
    for r in rows(folder, "queue_entries"):
        if r["queue"] in queues:
            u = decode(r["value"], ("url",))
            if u is not None:
                out.append(dict(seq=r["seq"], queue=r["queue"], run_id=r["run_id"], url=u))
    return out


def keys_of(url):
    if not url.startswith(PN_HOST):
        return None, None
    parts = url[len(PN_HOST):].split("/")
    if len(parts) < 2:
        return None, None
    shop, prod = parts[0], parts[1].split("?")[0]
    if shop == "" or prod == "":
        return None, None
    return shop, prod


def product_keys(folder):
    return [(r["seq"], r["url"], *keys_of(r["url"]))
            for r in product_requests(folder, {"pasarnusa_products:start_urls"})]


def dedupe_product_urls(folder):
    best = {}
    for r in product_requests(folder, {"pasarnusa_products:start_urls", "belanjaku_products:start_urls"}):
        k = (r["queue"], r["run_id"], r["url"])
        if k not in best or r["seq"] < best[k]:
            best[k] = r["seq"]
    return [(*k, v) for k, v in best.items()]


def dry_run_categories(folder):
    per = defaultdict(list)
    for r in rows(folder, "queue_entries"):
        if r["queue"] == "pasarnusa_discovery:start_urls":
            v = decode(r["value"], ("category_slug",))
            if v is not None:
                per[r["run_id"]].append((r["seq"], v))
    out = []
    for run, lst in per.items():
        for seq, v in sorted(lst, reverse=True)[:2]:
            out.append((run, seq, v))
    return out


def shop_product_counts(folder):
    per = defaultdict(set)
    run_of = {r["seq"]: r["run_id"] for r in rows(folder, "queue_entries")}
    for seq, url, shop, prod in product_keys(folder):
        if shop is not None and prod is not None:
            per[(run_of[seq], shop)].add(prod)
    return [(*k, len(v)) for k, v in per.items()]


def top_shops_by_products(folder):
    per = defaultdict(set)
    for seq, url, shop, prod in product_keys(folder):
        if shop is not None and prod is not None:
            per[shop].add(prod)
    ranked = sorted(per.items(), key=lambda kv: (-len(kv[1]), kv[0].encode("utf-8")))[:10]
    return [(i + 1, s, len(v)) for i, (s, v) in enumerate(ranked)]


def seed_listing_requests(folder):
    out = []
    for r in rows(folder, "queue_entries"):
        q = r["queue"]
        if q not in ("pasarnusa_discovery:start_urls", "belanjaku_discovery:start_urls"):
            continue
        v = decode(r["value"], ("category_slug", "url"))
        if v is None:
            continue
        for lo, hi in ((0, M), (M, None)):
            h = "" if hi is None else str(hi)
            if q.startswith(PN):
                url = f"{PN_CAT}{v}?page=1&pmin={lo}&pmax={h}"
                mp = PN
            else:
                cat = v.split("/")[-1]
                url = f"{BL_SEARCH}?category={cat}&minPrice={lo}&maxPrice={h}&page=1&start=0"
                mp = BL
            out.append((r["seq"], r["run_id"], mp, lo, hi, url))
    return out


def batch_lookups(folder):
    per = defaultdict(list)
    for r in product_requests(folder, {"pasarnusa_products:start_urls"}):
        shop, prod = keys_of(r["url"])
        if shop is None:
            continue
        per[r["run_id"]].append((r["seq"], shop, prod))
    out = []
    for run, lst in per.items():
        lst.sort()
        for b in range(0, len(lst), 3):
            chunk = lst[b:b + 3]
            body = [{"variables": {"shopDomain": s, "productKey": p}} for _, s, p in chunk]
            out.append((run, b // 3 + 1, len(chunk), chunk[0][0], json.dumps(body)))
    return out


def load_category_seeds(folder):
    out = []
    for r in rows(folder, "category_seeds"):
        s = strip(r["url"])
        if s:
            out.append((s, s.split("/")[-1]))
    return out


# Captures --------------------------------------------------------------------------------

def outcome(mp, status):
    if 200 <= status <= 299:
        return "ok"
    if mp == BL and status == 422:
        return "empty"
    return "error"


def classify_responses(folder):
    return [(r["page_key"], r["marketplace"], r["status"], outcome(r["marketplace"], r["status"]))
            for r in captures(folder)]


def stage_counts(folder):
    c = defaultdict(int)
    for r in captures(folder):
        c[(r["run_id"], r["marketplace"], r["stage"])] += 1
    return [(*k, v) for k, v in c.items()]


def latest_capture_per_request(folder):
    per = defaultdict(list)
    for r in captures(folder):
        per[(r["method"], r["url"], r["request_body"])].append(r)
    out = []
    for k, lst in per.items():
        last = max(lst, key=lambda r: r["seq"])
        out.append((*k, last["page_key"], last["seq"], last["status"], len(lst)))
    return out


def retry_queue(folder):
    per = defaultdict(list)
    for r in captures(folder):
        per[(r["run_id"], r["method"], r["url"], r["request_body"])].append(r)
    out = []
    for k, lst in per.items():
        last = max(lst, key=lambda r: r["seq"])
        if outcome(last["marketplace"], last["status"]) == "error":
            out.append((*k, last["status"], last["seq"], len(lst)))
    return out


def capture_outcome_report(folder):
    g = defaultdict(lambda: dict(ok=0, empty=0, error=0, req=defaultdict(list)))
    for r in captures(folder):
        d = g[(r["run_id"], r["marketplace"], r["stage"])]
        o = outcome(r["marketplace"], r["status"])
        d[o] += 1
        d["req"][(r["method"], r["url"], r["request_body"])].append(r)
    out = []
    for k, d in g.items():
        unresolved = sum(1 for lst in d["req"].values()
                         if outcome(*(lambda x: (x["marketplace"], x["status"]))(max(lst, key=lambda r: r["seq"]))) == "error")
        out.append((*k, d["ok"], d["empty"], d["error"], len(d["req"]), unresolved))
    return out


def canonical(url):
    u = url.split("#", 1)[0]
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)(.*)$", u)
    head, rest = (m.group(1), m.group(2)) if m else ("", u)
    path, _, query = rest.partition("?")
    ps = [p for p in query.split("&") if p != ""]
    ps.sort(key=lambda p: (p.split("=", 1)[0], p.split("=", 1)[1] if "=" in p else "", p))
    return head.lower() + path + ("?" + "&".join(ps) if ps else "")


def unseen_requests(folder):
    seen = {canonical(r["url"]) for r in captures(folder) if r["method"] == "GET"}
    best = {}
    for r in product_requests(folder, {"belanjaku_products:start_urls"}):
        c = canonical(r["url"])
        if c in seen:
            continue
        if c not in best or r["seq"] < best[c][0]:
            best[c] = (r["seq"], r["run_id"], r["url"])
    return list(best.values())


def match_product_requests(folder):
    latest = {}
    for r in captures(folder):
        if r["method"] != "GET":
            continue
        k = (r["run_id"], r["url"])
        if k not in latest or r["seq"] > latest[k]["seq"]:
            latest[k] = r
    out = []
    for r in product_requests(folder, {"belanjaku_products:start_urls"}):
        c = latest.get((r["run_id"], r["url"]))
        out.append((r["seq"], r["run_id"], r["url"], c and c["page_key"], c and c["status"], c and c["seq"]))
    return out


# Page state ------------------------------------------------------------------------------

MARK = "window.__cache="


def state_of(page):
    if page is None:
        return None
    i = page.find(MARK)
    if i < 0:
        return None
    b = i + len(MARK)
    j = page.find("}};", b)
    if j < 0:
        return None
    return load_obj(page[b:j + 2])


def state_pages(folder):
    out = []
    for r in captures(folder):
        if r["marketplace"] == PN and r["stage"] == "discovery" and r["status"] == 200 and r["body"] is not None:
            out.append((r["page_key"], r["body"]))
    for r in rows(folder, "category_pages"):
        if r["marketplace"] == PN and r["status"] == 200 and r["html"] is not None:
            out.append((r["page_key"], r["html"]))
    return out


def extract_page_state(folder):
    out = []
    for pk, page in state_pages(folder):
        st = state_of(page)
        if st is None:
            continue
        for i, (k, v) in enumerate(st, 1):
            out.append((pk, i, k, json.dumps(to_plain(v))))
    return out


def walk(st):
    """Depth-first walk: yields (kind, payload) events."""
    roots_key = next((k for k, _ in st if "$ROOT_QUERY.categoryAllList" in k), None)
    if roots_key is None:
        return [], []
    ent = st.get(roots_key)
    roots = ent.get("categories") if isinstance(ent, _Obj) else None
    leaves, anomalies = [], []
    keys = {}
    for k, v in st:
        keys.setdefault(k, v)
    reach_count = defaultdict(int)

    def visit(node_id, path, depth):
        node = keys[node_id]
        reach_count[node_id] += 1
        if not isinstance(node, _Obj):
            return
        if not node.has("child"):
            url = node.get("url")
            slug = url[len(PN_CAT):] if isinstance(url, str) and url.startswith(PN_CAT) else url
            leaves.append((depth, slug))
            return
        ch = node.get("child")
        if ch is None:
            return
        if isinstance(ch, list) and len(ch) == 0:
            anomalies.append(("empty", node_id))
        for c in ch if isinstance(ch, list) else []:
            cid = c.get("id") if isinstance(c, _Obj) else None
            if cid is None:
                continue
            if cid in path:
                anomalies.append(("cycle", cid))
                continue
            if cid not in keys:
                anomalies.append(("dangling", cid))
                continue
            visit(cid, path + [cid], depth + 1)

    for r in roots or []:
        rid = r.get("id") if isinstance(r, _Obj) else None
        if rid is None or rid not in keys:
            continue
        visit(rid, [rid], 0)
    for n, c in reach_count.items():
        if c >= 2 and isinstance(keys[n], _Obj):
            anomalies.append(("shared", n))
    return leaves, anomalies


def category_states(folder):
    for r in rows(folder, "category_pages"):
        if r["marketplace"] == PN and r["status"] == 200 and r["html"] is not None:
            st = state_of(r["html"])
            if st is not None:
                yield r, st


def pasarnusa_category_leaves(folder):
    out = []
    for r, st in category_states(folder):
        leaves, _ = walk(st)
        for i, (d, slug) in enumerate(leaves, 1):
            out.append((r["page_key"], i, d, slug))
    return out


def category_tree_anomalies(folder):
    out = set()
    for r, st in category_states(folder):
        _, an = walk(st)
        for kind, nid in an:
            out.add((r["page_key"], kind, nid))
    return list(out)


def unvisited_leaf_categories(folder):
    best = None
    for r, st in category_states(folder):
        leaves, _ = walk(st)
        if leaves:
            k = (r["fetched_at"], r["page_key"])
            if best is None or k > best[0]:
                best = (k, {s for _, s in leaves})
    slugs = best[1] if best else set()
    runs, visited = set(), set()
    for r in captures(folder):
        if r["marketplace"] == PN and r["stage"] == "discovery":
            runs.add(r["run_id"])
            visited.add((r["run_id"], pn_category(r["url"])))
    return [(run, s) for run in runs for s in slugs if (run, s) not in visited]


class _Tree(HTMLParser):
    VOID = set("area base br col embed hr img input keygen link meta param source track wbr".split())

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = {"tag": "#root", "attrs": {}, "kids": [], "text": []}
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = {"tag": tag, "attrs": dict(attrs), "kids": [], "text": []}
        self.stack[-1]["kids"].append(el)
        if tag not in self.VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1]["kids"].append(data)


def tree(html):
    t = _Tree()
    t.feed(html)
    t.close()
    return t.root


def iter_elems(el):
    yield el
    for k in el["kids"]:
        if isinstance(k, dict):
            yield from iter_elems(k)


def text_of(el):
    return "".join(k if isinstance(k, str) else text_of(k) for k in el["kids"])


def belanjaku_category_links(folder):
    out = []
    for r in rows(folder, "category_pages"):
        if r["marketplace"] != BL or r["status"] != 200 or r["html"] is None:
            continue
        root = tree(r["html"])
        links = []

        def rec(el, inside):
            cls = el["attrs"].get("class") or ""
            inside = inside or "categories" in cls.split()
            for k in el["kids"]:
                if isinstance(k, dict):
                    kc = k["attrs"].get("class") or ""
                    if k["tag"] == "a" and inside and "category__name-level-4" in kc and k["attrs"].get("href") is not None:
                        links.append(urljoin(r["url"], k["attrs"]["href"]))
                    rec(k, inside)

        rec(root, False)
        for i, u in enumerate(links, 1):
            out.append((r["page_key"], i, u))
    return out


# Listings ----------------------------------------------------------------------------------

def qparam(url, name):
    m = re.search(r"[?&]" + re.escape(name) + r"=([^&#]*)", url)
    return m.group(1) if m else ""


def pn_category(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/p/([^?]*)", url)
    return m.group(1) if m and m.group(1) != "" else None


def band(mp, url):
    if mp == PN:
        cat = pn_category(url)
        lo_r, hi_r = qparam(url, "pmin"), qparam(url, "pmax")
    else:
        c = qparam(url, "category")
        try:
            cat = unquote_plus(c, errors="strict") if c != "" else None
        except UnicodeDecodeError:
            cat = None
        if c != "" and "%" in c and not re.fullmatch(r"([^%]|%[0-9A-Fa-f]{2})*", c):
            cat = None
        lo_r, hi_r = qparam(url, "minPrice"), qparam(url, "maxPrice")
    pg = qparam(url, "page")
    lo = 0 if lo_r == "" else (int(lo_r) if INT.match(lo_r) else None)
    page = 0 if pg == "" else (int(pg) if INT.match(pg) else None)
    if hi_r == "":
        hi = None
    elif INT.match(hi_r):
        hi = int(hi_r)
        if hi == 0 and lo is not None and lo > 0:
            hi = None
    else:
        hi = None
    return cat, lo, hi, page


def decode_listing_requests(folder):
    return [(r["page_key"], r["marketplace"], *band(r["marketplace"], r["url"]))
            for r in captures(folder) if r["stage"] == "discovery"]


def pn_count(html):
    root = tree(html)
    target = next((e for e in iter_elems(root) if "css-7qk2rd" in (e["attrs"].get("class") or "").split()), None)
    if target is None:
        return 0
    strongs = [e for e in iter_elems(target) if e["tag"] == "strong" and e is not target]
    if not strongs:
        return 0
    d = re.sub(r"[^0-9]", "", text_of(strongs[-1]))
    return int(d) if d else None


def listing_counts(folder):
    out = []
    for r in captures(folder):
        if r["stage"] != "discovery":
            continue
        if r["marketplace"] == PN and r["status"] == 200:
            n = 0 if r["body"] is None else pn_count(r["body"])
            out.append((r["page_key"], n, None if n is None else math.ceil(n / 60)))
        elif r["marketplace"] == BL and r["status"] == 422:
            out.append((r["page_key"], 0, 0))
        elif r["marketplace"] == BL and r["status"] == 200:
            v = loads(r["body"]) if r["body"] is not None else _BAD
            if v is _BAD:
                continue
            d = v.get("data") if isinstance(v, _Obj) else None
            pg = d.get("paging") if isinstance(d, _Obj) else None
            pg = pg if isinstance(pg, _Obj) else _Obj()
            out.append((r["page_key"], trunc_of(pg.get("total_item")), trunc_of(pg.get("total_page"))))
    return out


def search_products(st):
    k = next((k for k, _ in st if k.startswith("$ROOT_QUERY.searchProduct")), None)
    if k is None:
        return None
    e = st.get(k)
    p = e.get("products") if isinstance(e, _Obj) else None
    return p if isinstance(p, list) else None


def state_urls(body):
    st = state_of(body)
    if st is None:
        return None
    keys = {}
    for k, v in st:
        keys.setdefault(k, v)
    out = []
    for i, p in enumerate(search_products(st) or [], 1):
        pid = p.get("id") if isinstance(p, _Obj) else None
        e = keys.get(pid) if pid is not None else None
        url = e.get("url") if isinstance(e, _Obj) else None
        if url is not None:
            out.append((i, as_text(url), as_text(e.get("price"))))
    return out


def json_urls(body):
    v = loads(body) if body is not None else _BAD
    if v is _BAD:
        return None
    d = v.get("data") if isinstance(v, _Obj) else None
    prods = d.get("products") if isinstance(d, _Obj) else None
    out = []
    for i, p in enumerate(prods if isinstance(prods, list) else [], 1):
        fid = as_text(p.get("formattedId")) if isinstance(p, _Obj) else None
        sku = as_text(p.get("itemSku")) if isinstance(p, _Obj) else None
        url = None if fid is None or sku is None else f"{BL_PRODUCT}{fid}/_summary?defaultItemSku={sku}"
        pr = p.get("price") if isinstance(p, _Obj) else None
        out.append((i, url, fid, pr.get("minPrice") if isinstance(pr, _Obj) else None))
    return out


def listing_urls_from_state(folder):
    out = []
    for r in captures(folder):
        if r["marketplace"] == PN and r["stage"] == "discovery" and r["status"] == 200:
            for i, u, _ in state_urls(r["body"]) or []:
                out.append((r["page_key"], i, u))
    return out


def listing_urls_from_json(folder):
    out = []
    for r in captures(folder):
        if r["marketplace"] == BL and r["stage"] == "discovery" and r["status"] == 200:
            for i, u, _, _ in json_urls(r["body"]) or []:
                out.append((r["page_key"], i, u))
    return out


def page_listed(r):
    if r["marketplace"] == PN:
        return [(i, u) for i, u, _ in state_urls(r["body"]) or []]
    return [(i, u) for i, u, _, _ in json_urls(r["body"]) or []]


def latest_ok(folder):
    best = {}
    for r in captures(folder):
        if r["stage"] == "discovery" and r["status"] == 200:
            k = (r["run_id"], r["url"])
            if k not in best or r["seq"] > best[k]["seq"]:
                best[k] = r
    return list(best.values())


def category_product_counts(folder):
    g = defaultdict(lambda: [0, set()])
    for r in latest_ok(folder):
        cat = band(r["marketplace"], r["url"])[0]
        d = g[(r["run_id"], r["marketplace"], cat)]
        d[0] += 1
        for _, u in page_listed(r):
            d[1].add(u)
    return [(*k, a, len(b)) for k, (a, b) in g.items()]


def duplicate_discoveries(folder):
    g = defaultdict(lambda: [0, set()])
    for r in latest_ok(folder):
        for _, u in page_listed(r):
            if u is None:
                continue
            d = g[(r["run_id"], u)]
            d[0] += 1
            d[1].add(r["page_key"])
    return [(*k, a, len(b)) for k, (a, b) in g.items() if a >= 2]


def exact_distinct_urls_per_category(folder):
    g = defaultdict(set)
    for r in captures(folder):
        if r["stage"] == "discovery" and r["status"] == 200:
            cat = band(r["marketplace"], r["url"])[0]
            s = g[(r["run_id"], r["marketplace"], cat)]
            for _, u in page_listed(r):
                if u is not None:
                    s.add(u)
    return [(*k, len(v)) for k, v in g.items()]


def listing_count_mismatch(folder):
    counts = {pk: n for pk, n, _ in listing_counts(folder)}
    out = []
    for r in captures(folder):
        if r["stage"] != "discovery" or r["status"] != 200:
            continue
        n = counts.get(r["page_key"])
        if n is None:
            continue
        page = band(r["marketplace"], r["url"])[3]
        s = PAGE[r["marketplace"]]
        expected = max(0, min(s, n - (page - 1) * s))
        if r["marketplace"] == PN:
            st = state_of(r["body"])
            p = search_products(st) if st is not None else None
            listed = len(p) if p is not None else 0
        else:
            v = loads(r["body"]) if r["body"] is not None else _BAD
            d = v.get("data") if isinstance(v, _Obj) else None
            p = d.get("products") if isinstance(d, _Obj) else None
            listed = len(p) if isinstance(p, list) else 0
        if listed != expected:
            out.append((r["page_key"], r["marketplace"], r["url"], expected, listed))
    return out


def items(folder):
    best = {}
    for r in captures(folder):
        if r["stage"] != "discovery" or r["status"] != 200:
            continue
        cat = band(r["marketplace"], r["url"])[0]
        if r["marketplace"] == PN:
            got = [(u, price_text(p)) for _, u, p in state_urls(r["body"]) or []]
        else:
            got = [(fid, trunc_of(mp)) for _, _, fid, mp in json_urls(r["body"]) or []]
        for iid, price in got:
            if iid is None or price is None:
                continue
            k = (r["marketplace"], cat, iid)
            if k not in best or price < best[k]:
                best[k] = price
    return best


def plan_price_bands(folder):
    per = defaultdict(list)
    for (mp, cat, _), p in items(folder).items():
        if 0 <= p <= M:
            per[(mp, cat)].append(p)
    out = []

    def go(mp, cat, ps, lo, hi):
        n = sum(1 for p in ps if lo <= p <= hi)
        if n == 0:
            return
        cap = CAP[mp]
        if n <= cap or lo == hi:
            out.append((mp, cat, lo, hi, n, n > cap))
            return
        mid = (lo + hi) // 2
        sub = [p for p in ps if lo <= p <= hi]
        go(mp, cat, sub, lo, mid)
        go(mp, cat, sub, mid + 1, hi)

    for (mp, cat), ps in per.items():
        go(mp, cat, ps, 0, M)
    return out


def extend_open_band(folder):
    per = defaultdict(list)
    for (mp, cat, _), p in items(folder).items():
        if p >= M:
            per[(mp, cat)].append(p)
    out = []
    for (mp, cat), ps in per.items():
        lo = M
        while sum(1 for p in ps if p >= lo) > CAP[mp]:
            n = sum(1 for p in ps if lo <= p <= 2 * lo - 1)
            if n:
                out.append((mp, cat, lo, 2 * lo - 1, n))
            lo *= 2
        n = sum(1 for p in ps if p >= lo)
        if n:
            out.append((mp, cat, lo, None, n))
    return out


def exact_quantiles(folder):
    per = defaultdict(list)
    for (mp, cat, _), p in items(folder).items():
        per[(mp, cat)].append(p)
    out = []
    for k, ps in per.items():
        ps.sort()
        n = len(ps)

        def q(x):
            need = x * n
            for i, p in enumerate(ps, 1):
                if i >= need:
                    return p
            return ps[-1]
        out.append((*k, n, q(0.5), q(0.9)))
    return out


def first_pages(folder):
    """Per run and url the latest 200 (or belanjaku 422) discovery capture on page 1."""
    counts = {pk: (n, pc) for pk, n, pc in listing_counts(folder)}
    best = {}
    for r in captures(folder):
        if r["stage"] != "discovery":
            continue
        if not (r["status"] == 200 or (r["marketplace"] == BL and r["status"] == 422)):
            continue
        cat, lo, hi, page = band(r["marketplace"], r["url"])
        if page != 1:
            continue
        k = (r["run_id"], r["url"])
        if k not in best or r["seq"] > best[k]["seq"]:
            best[k] = r
    out = []
    for r in best.values():
        cat, lo, hi, page = band(r["marketplace"], r["url"])
        n, pc = counts.get(r["page_key"], (None, None))
        out.append(dict(run_id=r["run_id"], mp=r["marketplace"], cat=cat, lo=lo, hi=hi, n=n, pc=pc))
    return out


def action_of(b):
    cap = CAP[b["mp"]]
    if b["n"] is not None and b["n"] > cap:
        return "split" if b["hi"] is not None and b["lo"] < b["hi"] else "overflow"
    return "accept"


def split_price_bands(folder):
    out = []
    for b in first_pages(folder):
        a = action_of(b)
        if a == "split":
            mid = (b["lo"] + b["hi"]) // 2
            out.append((b["run_id"], b["mp"], b["cat"], b["lo"], mid, a))
            out.append((b["run_id"], b["mp"], b["cat"], mid + 1, b["hi"], a))
        else:
            out.append((b["run_id"], b["mp"], b["cat"], b["lo"], b["hi"], a))
    return out


def listing_url(mp, cat, lo, hi, page):
    h = "" if hi is None else str(hi)
    if mp == PN:
        return f"{PN_CAT}{cat}?page={page}&pmin={lo}&pmax={h}"
    return f"{BL_SEARCH}?category={cat}&minPrice={lo}&maxPrice={h}&page={page}&start={(page - 1) * 40}"


def paginate_bands(folder):
    out = []
    for b in first_pages(folder):
        if action_of(b) == "split" or not b["n"] or b["pc"] is None:
            continue
        for p in range(1, min(b["pc"], PAGE_CAP[b["mp"]]) + 1):
            out.append((b["run_id"], b["mp"], b["cat"], b["lo"], b["hi"], p,
                        listing_url(b["mp"], b["cat"], b["lo"], b["hi"], p)))
    return out


def missing_listing_pages(folder):
    present = {(r["run_id"], r["url"]) for r in captures(folder)
               if r["stage"] == "discovery" and r["status"] == 200}
    return [(run, mp, url, p) for run, mp, cat, lo, hi, p, url in paginate_bands(folder)
            if (run, url) not in present]


def discovery(folder, mp):
    """The band walk, as a crawler would run it over the captured pages."""
    statuses = {200} if mp == PN else {200, 422}
    latest = {}
    for r in captures(folder):
        if r["marketplace"] == mp and r["stage"] == "discovery" and r["status"] in statuses:
            k = (r["run_id"], r["url"])
            if k not in latest or r["seq"] > latest[k]["seq"]:
                latest[k] = r
    pages = defaultdict(list)
    for (run, url), r in latest.items():
        cat, lo, hi, page = band(mp, url)
        pages[(run, cat, lo, hi, page)].append(r)
    counts = {pk: (n, pc) for pk, n, pc in listing_counts(folder)}
    seeds = set()
    for r in rows(folder, "queue_entries"):
        if mp == PN and r["queue"] == "pasarnusa_discovery:start_urls":
            v = decode(r["value"], ("category_slug",))
            if v is not None:
                seeds.add((r["run_id"], v))
        if mp == BL and r["queue"] == "belanjaku_discovery:start_urls":
            v = decode(r["value"], ("url",))
            if v is not None:
                seeds.add((r["run_id"], v.split("/")[-1]))
    found = {}

    def emit(run, r):
        for _, u in page_listed(r):
            if u is None:
                continue
            k = (run, u)
            if k not in found or r["seq"] < found[k]:
                found[k] = r["seq"]

    def visit(run, cat, lo, hi, depth=0):
        firsts = pages.get((run, cat, lo, hi, 1))
        if not firsts or depth > 80:
            return
        r1 = max(firsts, key=lambda r: r["seq"])
        n, pc = counts.get(r1["page_key"], (None, None))
        if n is None:
            return
        cap = CAP[mp]
        if n > cap and hi is not None and lo < hi:
            mid = (lo + hi) // 2
            visit(run, cat, lo, mid, depth + 1)
            visit(run, cat, mid + 1, hi, depth + 1)
            return
        if n > cap and hi is None and mp == BL:
            visit(run, cat, 2 * lo, None, depth + 1)
        if n == 0 or pc is None:
            return
        for p in range(1, min(pc, PAGE_CAP[mp]) + 1):
            for r in pages.get((run, cat, lo, hi, p), []):
                emit(run, r)

    for run, cat in seeds:
        visit(run, cat, 0, M)
        visit(run, cat, M, None)
    return [(run, u, s) for (run, u), s in found.items()]


# Product documents --------------------------------------------------------------------

def pn_product_captures(folder):
    for r in captures(folder):
        if r["marketplace"] == PN and r["stage"] == "products" and r["status"] == 200 and r["body"] is not None:
            yield r


def docs_of(body):
    v = loads(strip(body))
    if v is _BAD:
        return None
    if isinstance(v, _Obj):
        return [v]
    if isinstance(v, list):
        return v
    return None


def unbatch_responses(folder):
    out = []
    for r in pn_product_captures(folder):
        for i, d in enumerate(docs_of(r["body"]) or [], 1):
            out.append((r["page_key"], i, json.dumps(to_plain(d))))
    return out


def layouts(folder):
    for r in pn_product_captures(folder):
        for i, d in enumerate(docs_of(r["body"]) or [], 1):
            data = d.get("data") if isinstance(d, _Obj) else None
            lay = data.get("pdpGetLayout") if isinstance(data, _Obj) else None
            if isinstance(lay, _Obj):
                yield r, i, lay


def comp(lay, name):
    for c in lay.get("components") or []:
        if isinstance(c, _Obj) and c.get("name") == name:
            data = c.get("data")
            return data[0] if isinstance(data, list) and data else None
    return None


def has_comp(lay, name):
    return any(isinstance(c, _Obj) and c.get("name") == name for c in lay.get("components") or [])


def stat(m, k, f):
    if not isinstance(m, _Obj) or not m.has(k):
        return 0
    return f(m.get(k))


def first_segment(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/?#]+)", url or "")
    return m.group(1) if m else None


def parent(lay):
    b = lay.get("basicInfo") or _Obj()
    cat = b.get("category") or _Obj()
    det = comp(lay, "product_detail")
    desc = None
    if isinstance(det, _Obj):
        for e in det.get("content") or []:
            if e.get("title") == "Deskripsi":
                desc = e.get("subtitle")
                break
    med = comp(lay, "product_media")
    imgs = None
    if isinstance(med, _Obj) and med.get("media") is not None:
        imgs = [m.get("urlOriginal") for m in med.get("media") if m.get("type") == "image"]
    w = b.get("weight")
    bc = cat.get("breadcrumbURL")
    return dict(
        shop_name=b.get("shopName"), shop_domain=first_segment(b.get("url")),
        category_breadcrumb=bc[len(PN_CAT):] if isinstance(bc, str) and bc.startswith(PN_CAT) else bc,
        categories=None if cat.get("detail") is None else [d.get("name") for d in cat.get("detail")],
        weight=None if w is None else as_text(w) + " " + (b.get("weightUnit") or ""),
        description=desc, image_urls=imgs,
        rating=stat(b.get("stats"), "rating", num_of), review_count=stat(b.get("stats"), "countReview", trunc_of),
        view_count=stat(b.get("stats"), "countView", trunc_of), sale_count=stat(b.get("txStats"), "countSold", trunc_of),
    )


def layout_parent_fields(folder):
    out = []
    for r, i, lay in layouts(folder):
        p = parent(lay)
        out.append((r["page_key"], i, p["shop_name"], p["shop_domain"], p["category_breadcrumb"], p["categories"],
                    p["weight"], p["description"], p["image_urls"],
                    None if p["rating"] is None else float(p["rating"]), p["review_count"], p["view_count"],
                    p["sale_count"]))
    return out


def options_of(var, ids):
    want = {int_of(x) for x in ids or []}
    out = []
    for ax in var.get("variants") or []:
        for o in ax.get("option") or []:
            oid = int_of(o.get("productVariantOptionID"))
            if oid is not None and oid in want:
                out.append({"key": ax.get("name"), "value": as_text(o.get("value"))})
    return out


def variant_rows(folder):
    out = []
    for r, i, lay in layouts(folder):
        if not has_comp(lay, "new_variant_options"):
            continue
        var = comp(lay, "new_variant_options")
        if not isinstance(var, _Obj):
            continue
        for j, ch in enumerate(var.get("children") or [], 1):
            if ch.get("productURL") is None:
                continue
            pic = ch.get("picture")
            st = ch.get("stock")
            out.append((r["page_key"], i, j, ch.get("productName"), ch.get("productURL"), trunc_of(ch.get("price")),
                        price_text(ch.get("slashPriceFmt")), trunc_of(st.get("stock")) if isinstance(st, _Obj) else None,
                        [pic.get("urlOriginal")] if isinstance(pic, _Obj) else None,
                        options_of(var, ch.get("optionID"))))
    return out


def single_product_rows(folder):
    out = []
    for r, i, lay in layouts(folder):
        if has_comp(lay, "new_variant_options"):
            continue
        url = (lay.get("basicInfo") or _Obj()).get("url")
        if url is None:
            continue
        c = comp(lay, "product_content") or _Obj()
        pr = c.get("price") if isinstance(c.get("price"), _Obj) else _Obj()
        st = c.get("stock") if isinstance(c.get("stock"), _Obj) else _Obj()
        out.append((r["page_key"], i, c.get("name"), url, trunc_of(pr.get("value")), price_text(pr.get("slashPriceFmt")),
                    trunc_of(st.get("value")), []))
    return out


def weight_grams(folder):
    out = []
    for r, i, lay in layouts(folder):
        b = lay.get("basicInfo") or _Obj()
        v = trunc_of(b.get("weight"))
        u = b.get("weightUnit")
        out.append((r["page_key"], i, v, u, None if v is None else (v * 1000 if u == "KILOGRAM" else v)))
    return out


def parse_price_text(folder):
    texts = set()
    for r, i, lay in layouts(folder):
        for c in lay.get("components") or []:
            for d in c.get("data") or []:
                if not isinstance(d, _Obj):
                    continue
                pr = d.get("price")
                if isinstance(pr, _Obj) and isinstance(pr.get("slashPriceFmt"), str):
                    texts.add(pr.get("slashPriceFmt"))
                for ch in d.get("children") or []:
                    if isinstance(ch.get("slashPriceFmt"), str):
                        texts.add(ch.get("slashPriceFmt"))
    return [(t, price_text(t)) for t in texts]


def summaries(folder):
    for r in captures(folder):
        if r["marketplace"] == BL and r["stage"] == "products" and r["status"] == 200 and r["body"] is not None:
            v = loads(r["body"])
            if v is _BAD or not isinstance(v, _Obj):
                continue
            d = v.get("data")
            if isinstance(d, _Obj):
                yield r, d


def summary_rows(folder):
    out = []
    for r, d in summaries(folder):
        brand = (d.get("brand") or _Obj()).get("name") if isinstance(d.get("brand"), _Obj) else None
        price = d.get("price") if isinstance(d.get("price"), _Obj) else _Obj()
        mer = d.get("merchant") if isinstance(d.get("merchant"), _Obj) else _Obj()
        cats = d.get("categories")
        mu = mer.get("url")
        out.append((r["page_key"], as_text(d.get("name")), as_text(d.get("url")), None if brand == "no brand" else brand,
                    trunc_of(price.get("offered")), trunc_of(price.get("listed")), trunc_of(d.get("stock")),
                    as_text(d.get("weight")), mer.get("name"), None if mu is None else mu.replace("/merchant/", ""),
                    cats[-1].get("url") if isinstance(cats, list) and cats else None,
                    None if cats is None else [c.get("name") for c in cats],
                    None if d.get("images") is None else [i.get("full") for i in d.get("images")],
                    num_of((d.get("review") or _Obj()).get("rating")) if isinstance(d.get("review"), _Obj) else None,
                    stat(d.get("review"), "count", trunc_of), stat(d.get("statistics"), "seen", trunc_of),
                    stat(d.get("statistics"), "sold", trunc_of)))
    return out


def selected_options(folder):
    out = []
    for r, d in summaries(folder):
        opts = []
        for o in d.get("options") or []:
            if o.get("selected") is True:
                for a in o.get("attributes") or []:
                    opts.append({"key": a.get("name"), "value": as_text(a.get("value"))})
        out.append((r["page_key"], opts))
    return out


def sibling_variant_requests(folder):
    out = []
    for r, d in summaries(folder):
        if "defaultItemSku=" not in r["url"]:
            continue
        for i, o in enumerate(d.get("options") or [], 1):
            if o.get("selected") is False:
                out.append((r["page_key"], i, f"{BL_PRODUCT}{as_text(o.get('id'))}/_summary"))
    return out


# Feeds -----------------------------------------------------------------------------------

PRODUCT_FIELDS = ["name", "description", "options", "url", "marketplace", "category_breadcrumb", "price",
                  "strike_price", "weight", "brand", "stock", "shop_name", "shop_domain", "image_urls", "rating",
                  "review_count", "view_count", "sale_count", "categories"]
INTS = {"price", "strike_price", "stock", "review_count", "view_count", "sale_count"}


def feed_row(obj):
    out = {}
    for f in PRODUCT_FIELDS:
        v = obj.get(f)
        if f in INTS:
            out[f] = int_of(v)
        elif f == "rating":
            out[f] = num_of(v)
        elif f == "options":
            if isinstance(v, list):
                out[f] = [{"key": as_text(o.get("key")), "value": as_text(o.get("value"))} if isinstance(o, _Obj) else None for o in v]
            elif isinstance(v, _Obj):
                out[f] = [{"key": as_text(v.get("key")), "value": as_text(v.get("value"))}]
            else:
                out[f] = None
        elif f in ("image_urls", "categories"):
            out[f] = [as_text(x) for x in v] if isinstance(v, list) else None
        else:
            out[f] = as_text(v)
    return out


def load_product_feed(folder):
    out = []
    for r in rows(folder, "feed_lines"):
        o = load_obj(strip(r["line"]))
        if o is None:
            continue
        row = feed_row(o)
        out.append((r["path"], r["line_no"], *[row[f] for f in PRODUCT_FIELDS]))
    return out


def feed_reject_lines(folder):
    out = []
    for r in rows(folder, "feed_lines"):
        if load_obj(strip(r["line"])) is None:
            out.append((r["path"], r["line_no"], "blank" if r["line"].strip(" \t\n\r\f\v") == "" else "invalid"))
    return out


def latest_product_per_url(folder):
    best = {}
    for row in load_product_feed(folder):
        path, line_no = row[0], row[1]
        d = dict(zip(PRODUCT_FIELDS, row[2:]))
        if d["url"] is None or d["marketplace"] is None:
            continue
        stamp = path.split("/")[2]
        k = (d["marketplace"], d["url"])
        rank = (stamp, path, line_no)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, d)
    return [(k[0], k[1], rk[0], rk[1], rk[2], d["name"], d["price"], d["stock"]) for k, (rk, d) in best.items()]


def pasarnusa_discovery(folder):
    return discovery(folder, PN)


def belanjaku_discovery(folder):
    return discovery(folder, BL)


def stream_dedupe_urls(folder):
    return list({(r["queue"], r["url"]) for r in product_requests(
        folder, {"pasarnusa_products:start_urls", "belanjaku_products:start_urls"})})


def stream_capture_outcomes(folder):
    c = defaultdict(int)
    for r in captures(folder):
        c[(r["run_id"], r["marketplace"], r["stage"], outcome(r["marketplace"], r["status"]))] += 1
    return [(*k, v) for k, v in c.items()]


def stream_listing_urls(folder):
    out = set()
    for r in captures(folder):
        if r["stage"] == "discovery" and r["status"] == 200:
            for _, u in page_listed(r):
                if u is not None:
                    out.add((r["run_id"], r["marketplace"], u))
    return list(out)


def stream_feed_load(folder):
    return load_product_feed(folder)


def product_price_history(folder):
    per = {}
    for row in load_product_feed(folder):
        path, line_no = row[0], row[1]
        d = dict(zip(PRODUCT_FIELDS, row[2:]))
        if d["url"] is None or d["marketplace"] is None:
            continue
        k = (d["marketplace"], d["url"], path.split("/")[2])
        if k not in per or (path, line_no) > per[k][0]:
            per[k] = ((path, line_no), d["price"], d["stock"])
    hist = defaultdict(list)
    for (mp, url, stamp), (_, price, stock) in per.items():
        hist[(mp, url)].append((stamp, price, stock))
    out = []
    for (mp, url), lst in hist.items():
        prev = None
        for i, (stamp, price, stock) in enumerate(sorted(lst), 1):
            change = None if prev is None or price is None else price - prev
            out.append((mp, url, stamp, price, stock, prev, change, i))
            prev = price
    return out


def ordered_products(folder):
    """Product rows, each after what tells the latest row of a URL."""
    seqs = {r["page_key"]: r["seq"] for r in captures(folder)}
    out = []
    for r, i, lay in layouts(folder):
        p = parent(lay)
        base = dict(description=p["description"], marketplace=PN, category_breadcrumb=p["category_breadcrumb"],
                    weight=p["weight"], brand=None, shop_name=p["shop_name"], shop_domain=p["shop_domain"],
                    rating=None if p["rating"] is None else float(p["rating"]), review_count=p["review_count"],
                    view_count=p["view_count"], sale_count=p["sale_count"], categories=p["categories"])
        if has_comp(lay, "new_variant_options"):
            var = comp(lay, "new_variant_options")
            if not isinstance(var, _Obj):
                continue
            for j, ch in enumerate(var.get("children") or [], 1):
                if ch.get("productURL") is None:
                    continue
                pic, st = ch.get("picture"), ch.get("stock")
                out.append(((r["seq"], r["page_key"], i, j), dict(base, name=ch.get("productName"), url=ch.get("productURL"),
                                price=trunc_of(ch.get("price")), strike_price=price_text(ch.get("slashPriceFmt")),
                                stock=trunc_of(st.get("stock")) if isinstance(st, _Obj) else None,
                                image_urls=[pic.get("urlOriginal")] if isinstance(pic, _Obj) else None,
                                options=options_of(var, ch.get("optionID")))))
        else:
            url = (lay.get("basicInfo") or _Obj()).get("url")
            if url is None:
                continue
            c = comp(lay, "product_content") or _Obj()
            pr = c.get("price") if isinstance(c.get("price"), _Obj) else _Obj()
            st = c.get("stock") if isinstance(c.get("stock"), _Obj) else _Obj()
            out.append(((r["seq"], r["page_key"], i, 1), dict(base, name=c.get("name"), url=url, price=trunc_of(pr.get("value")),
                            strike_price=price_text(pr.get("slashPriceFmt")), stock=trunc_of(st.get("value")),
                            image_urls=p["image_urls"], options=[])))
    sel = {pk: o for pk, o in selected_options(folder)}
    names = ["page_key", "name", "url", "brand", "price", "strike_price", "stock", "weight", "shop_name",
             "shop_domain", "category_breadcrumb", "categories", "image_urls", "rating", "review_count",
             "view_count", "sale_count"]
    for row in summary_rows(folder):
        d = dict(zip(names, row))
        d.update(description=None, marketplace=BL, options=sel[d["page_key"]])
        out.append(((seqs[d["page_key"]], d["page_key"], 1, 1), d))
    return out


def union_products(folder):
    return [tuple(d[f] for f in PRODUCT_FIELDS) for _, d in ordered_products(folder)]


def shop_catalog_summary(folder):
    g, latest = defaultdict(list), {}
    for _, d in sorted(ordered_products(folder), key=lambda x: x[0]):
        if d["url"] is not None:
            latest[(d["marketplace"], d["url"])] = d
    for d in latest.values():
        if d["shop_domain"] is not None:
            g[(d["marketplace"], d["shop_domain"])].append(d)
    out = []
    for k, ds in g.items():
        prices = [d["price"] for d in ds if d["price"] is not None]
        stocks = [d["stock"] for d in ds if d["stock"] is not None]
        out.append((*k, len(ds),
                    min(prices) if prices else None, max(prices) if prices else None,
                    sum(prices) / len(prices) if prices else None, sum(stocks) if stocks else None))
    return out


def write_stage_table(folder):
    return [(q.split(":")[0], run, seq, d) for seq, q, run, d in decode_queue_entries(folder) if d is not None]


def walk_final_bands(folder, mp):
    """Final bounded bands of each run's walk, with their page-1 counts."""
    statuses = {200} if mp == PN else {200, 422}
    latest = {}
    for r in captures(folder):
        if r["marketplace"] == mp and r["stage"] == "discovery" and r["status"] in statuses:
            k = (r["run_id"], r["url"])
            if k not in latest or r["seq"] > latest[k]["seq"]:
                latest[k] = r
    firsts = defaultdict(list)
    for (run, url), r in latest.items():
        cat, lo, hi, page = band(mp, url)
        if page == 1:
            firsts[(run, cat, lo, hi)].append(r)
    counts = {pk: n for pk, n, _ in listing_counts(folder)}
    seeds = set()
    for r in rows(folder, "queue_entries"):
        if mp == PN and r["queue"] == "pasarnusa_discovery:start_urls":
            v = decode(r["value"], ("category_slug",))
        elif mp == BL and r["queue"] == "belanjaku_discovery:start_urls":
            v = decode(r["value"], ("url",))
            v = v.split("/")[-1] if v is not None else None
        else:
            continue
        if v is not None:
            seeds.add((r["run_id"], v))
    out = []

    def visit(run, cat, lo, hi, depth=0):
        fs = firsts.get((run, cat, lo, hi))
        if not fs or depth > 80:
            return
        n = counts.get(max(fs, key=lambda r: r["seq"])["page_key"])
        if n is None:
            return
        if n > CAP[mp] and hi is not None and lo < hi:
            mid = (lo + hi) // 2
            visit(run, cat, lo, mid, depth + 1)
            visit(run, cat, mid + 1, hi, depth + 1)
            return
        if n > CAP[mp] and hi is None and mp == BL:
            visit(run, cat, 2 * lo, None, depth + 1)
        if hi is not None and n > 0:
            out.append((run, mp, cat, lo, hi, n))

    for run, cat in seeds:
        visit(run, cat, 0, M)
        visit(run, cat, M, None)
    return out


def band_plan_drift(folder):
    walked = {}
    for mp in (PN, BL):
        for run, m, cat, lo, hi, n in walk_final_bands(folder, mp):
            walked[(run, m, cat, lo, hi)] = n
    per_run = defaultdict(dict)
    for r in captures(folder):
        if r["stage"] != "discovery" or r["status"] != 200:
            continue
        cat = band(r["marketplace"], r["url"])[0]
        if r["marketplace"] == PN:
            got = [(u, price_text(p)) for _, u, p in state_urls(r["body"]) or []]
        else:
            got = [(fid, trunc_of(mp)) for _, _, fid, mp in json_urls(r["body"]) or []]
        for iid, price in got:
            if iid is None or price is None:
                continue
            k = (r["run_id"], r["marketplace"], cat, iid)
            if k not in per_run or price < per_run[k]:
                per_run[k] = price
    prices = defaultdict(list)
    for (run, m, cat, _), p in per_run.items():
        if 0 <= p <= M:
            prices[(run, m, cat)].append(p)
    planned = {}

    def go(key, ps, lo, hi):
        n = sum(1 for p in ps if lo <= p <= hi)
        if n == 0:
            return
        if n <= CAP[key[1]] or lo == hi:
            planned[(*key, lo, hi)] = n
            return
        mid = (lo + hi) // 2
        sub = [p for p in ps if lo <= p <= hi]
        go(key, sub, lo, mid)
        go(key, sub, mid + 1, hi)

    for key, ps in prices.items():
        go(key, ps, 0, M)
    out = []
    for k in set(walked) | set(planned):
        w, p = walked.get(k), planned.get(k)
        if w is None:
            out.append((*k, None, p, "plan_only"))
        elif p is None:
            out.append((*k, w, None, "walk_only"))
        elif w != p:
            out.append((*k, w, p, "count_differs"))
    return out


def sibling_coverage(folder):
    caps = captures(folder)
    run_of = {r["page_key"]: r["run_id"] for r in caps}
    wanted = {(run_of[pk], url) for pk, _, url in sibling_variant_requests(folder)}
    statuses = defaultdict(set)
    for r in caps:
        if r["method"] == "GET" and r["marketplace"] == BL and r["stage"] == "products":
            statuses[r["run_id"], r["url"]].add(r["status"])
    per = defaultdict(lambda: [0, 0, 0, 0])
    for run, url in wanted:
        c = statuses.get((run, url))
        d = per[run]
        d[0] += 1
        if c is None:
            d[3] += 1
        elif any(200 <= status <= 299 for status in c):
            d[1] += 1
        else:
            d[2] += 1
    return [(run, *d) for run, d in per.items()]
