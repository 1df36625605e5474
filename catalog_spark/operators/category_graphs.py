"""One captured page's category tree as a graph; runs on executors, where the package may be absent."""

from __future__ import annotations

from collections import Counter


def graph_findings(roots: list[str], keys: list[str], nodes: list) -> list[tuple[str, str]] | None:
    """Problems of a page's tree if it has no cycle, else None.

    Paths are counted, not followed: a node has as many as its parents together. Two are as good as more.
    """
    known, children = set(keys), {n["id"]: [c for c in n["child_ids"] or () if c is not None] for n in nodes}
    done, open_, order = set(), set(), []
    todo = [(r, False) for r in roots if r in known]
    while todo:
        node, left = todo.pop()
        if left:
            open_.remove(node)
            done.add(node)
            order.append(node)
        elif node in open_:
            return None
        elif node not in done:
            open_.add(node)
            todo.append((node, True))
            todo += [(c, False) for c in children.get(node, ()) if c in known]
    paths = Counter(r for r in roots if r in known)
    for node in reversed(order):
        for child in children.get(node, ()):
            paths[child] = min(2, paths[child] + paths[node])
    found = [("shared", n) for n in order if paths[n] > 1 and n in children]
    found += [("dangling", c) for n in order for c in children.get(n, ()) if c not in known]
    return found + [("empty", n["id"]) for n in nodes if n["id"] in done and n["n_child"] == 0]
