"""Sequential, single-machine statements of the learners, for checking the Spark jobs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tests import reference_python as P


def mail_rows(root: str) -> tuple[list[dict], list[str]]:
    """Labelled current mail in merged order: dicts with seq, label, label_id, tokens."""
    listed = [r["mailbox"] for r in sorted(P.table(root, "mailboxes"), key=lambda r: r["position"])]
    stops = P.english_stop_words(root)
    by_label: dict[str, list[dict]] = defaultdict(list)
    for path, r in P.current_files(root).items():
        mb = path.split("/")[0]
        if r["content"] is None or mb not in listed:
            continue
        by_label[mb].append(r)
    labels = [m for m in listed if by_label.get(m)]
    k = len(labels)
    rows = []
    for lid, lab in enumerate(labels):
        for rank, r in enumerate(sorted(by_label[lab], key=lambda r: (r["landed_at"], r["file_id"]))):
            body = P.strip_headers(P.decode(r["content"]))
            toks = [t for t in P.tokenize(body) if t not in stops]
            rows.append({"seq": rank * k + lid, "label": lab, "label_id": lid, "tokens": toks, "path": r["path"]})
    rows.sort(key=lambda r: r["seq"])
    return rows, labels


def fit_vocab(rows: list[dict], warmup: int, words: int) -> dict[str, int]:
    counts = Counter(t for r in rows[:warmup] for t in r["tokens"])
    if not counts:
        return {}
    ordered = sorted(counts.values(), reverse=True)
    thr = ordered[min(words, len(ordered)) - 1]
    kept = sorted(t for t, n in counts.items() if n >= thr)
    return {t: i for i, t in enumerate(kept)}


def vectors(rows: list[dict], vocab: dict[str, int]) -> list[dict[int, int]]:
    return [dict(Counter(vocab[t] for t in r["tokens"] if t in vocab)) for r in rows]


def softmax(s: list[float], valid: list[bool] | None = None) -> list[float]:
    valid = valid or [True] * len(s)
    top = max(x for x, v in zip(s, valid) if v)
    e = [math.exp(x - top) if v else 0.0 for x, v in zip(s, valid)]
    tot = sum(e)
    return [round(x / tot, 9) for x in e]


def argmax(v: list[float]) -> int:
    best, idx = None, 0
    for i, x in enumerate(v):
        if not math.isnan(x) and x > -1 and (best is None or x > best):
            best, idx = x, i
    return idx


class Multinomial:
    def __init__(self, k: int, v: int):
        self.k, self.v = k, v
        self.n = [0.0] * k
        self.t = [0.0] * k
        self.nt: dict[tuple[int, int], float] = defaultdict(float)

    def scores(self, x: dict[int, int]) -> list[float]:
        return [
            math.log(self.n[c] + 1) + sum(cnt * math.log((self.nt[(c, t)] + 1) / (self.t[c] + self.v)) for t, cnt in x.items())
            for c in range(self.k)
        ]

    def votes(self, x: dict[int, int]) -> list[float]:
        return softmax(self.scores(x))

    def learn(self, x: dict[int, int], y: int, w: float = 1.0) -> None:
        self.n[y] += w
        for t, cnt in x.items():
            self.nt[(y, t)] += w * cnt
            self.t[y] += w * cnt


def curve(preds: list[tuple[int, int]], k: int) -> list[tuple]:
    """(n, accuracy, kappa, precision, recall, f) after every (pred, label)."""
    pc, ac, dc = [0] * k, [0] * k, [0] * k
    out = []
    for i, (p, a) in enumerate(preds, start=1):
        pc[p] += 1
        ac[a] += 1
        if p == a:
            dc[p] += 1
        acc = sum(dc) / i
        pe = sum(pc[c] * ac[c] for c in range(k)) / (i * i)
        kappa = 0.0 if 1 - pe == 0 else (acc - pe) / (1 - pe)
        upto = k - 1
        prec = None if upto < 1 or any(pc[c] == 0 for c in range(upto)) else sum(dc[c] / pc[c] for c in range(upto)) / upto
        rec = None if upto < 1 or any(ac[c] == 0 for c in range(upto)) else sum(dc[c] / ac[c] for c in range(upto)) / upto
        f = None if prec is None or rec is None or prec + rec == 0 else 2 * prec * rec / (prec + rec)
        out.append((i, acc, kappa, prec, rec, f))
    return out


def gaussian_votes(train_x, train_y, x_all, k: int, v: int, eps: float = 0.01) -> list[list[float]]:
    n = [0.0] * k
    s1 = defaultdict(float)
    s2 = defaultdict(float)
    for x, y in zip(train_x, train_y):
        n[y] += 1
        for t, cnt in x.items():
            s1[(y, t)] += cnt
            s2[(y, t)] += cnt * cnt
    out = []
    for x in x_all:
        scores = []
        for c in range(k):
            s = math.log(n[c] + 1)
            for t in range(v):
                mu = s1[(c, t)] / n[c] if n[c] else 0.0
                var = max(s2[(c, t)] / n[c] - mu * mu, 0.0) + eps if n[c] else eps
                xt = x.get(t, 0)
                s += -0.5 * math.log(2 * math.pi * var) - (xt - mu) ** 2 / (2 * var)
            scores.append(s)
        out.append(softmax(scores, [n[c] > 0 for c in range(k)]))
    return out


def unit(x: dict[int, int]) -> dict[int, float]:
    norm = math.sqrt(sum(c * c for c in x.values()))
    return {t: c / norm for t, c in x.items()} if norm > 0 else {}


def sigmoid(z: float) -> float:
    return 1.0 / (1.0 + math.exp(-z))


def perceptron(rows: list[dict], vecs: list[dict[int, int]], k: int, v: int, size: int = 50):
    """Per-row votes (weights before the row's batch) and the final weights."""
    w = [[0.0] * (v + 1) for _ in range(k)]
    votes = []
    for start in range(0, len(rows), size):
        batch = list(zip(rows[start : start + size], vecs[start : start + size]))
        g = [[0.0] * (v + 1) for _ in range(k)]
        for r, x in batch:
            ux = unit(x)
            h = [sigmoid(sum(w[c][t] * xv for t, xv in ux.items()) + w[c][v]) for c in range(k)]
            tot = sum(h)
            votes.append([round(hc / tot, 9) for hc in h])
            for c in range(k):
                d = ((1.0 if r["label_id"] == c else 0.0) - h[c]) * h[c] * (1 - h[c])
                for t, xv in ux.items():
                    g[c][t] += d * xv
                g[c][v] += d
        for c in range(k):
            for t in range(v + 1):
                w[c][t] += g[c][t] / len(batch)
    return votes, w


def selective(rows: list[dict], vecs: list[dict[int, int]], k: int, v: int, warmup: int, size: int = 50):
    nb = Multinomial(k, v)
    out = []
    for start in range(0, len(rows), size):
        batch = list(zip(rows[start : start + size], vecs[start : start + size], range(start, start + size)))
        scored = [(r, x, i, nb.votes(x)) for r, x, i in batch]
        for r, x, i, vt in scored:
            p = argmax(vt)
            trained = i < warmup or p == r["label_id"]
            out.append((r["seq"], vt, p, trained))
        for r, x, i, vt in scored:
            if i < warmup or argmax(vt) == r["label_id"]:
                nb.learn(x, r["label_id"])
    return out


def reset_on_epoch(root: str, rows: list[dict], k: int) -> list[tuple]:
    landed = {p: r["landed_at"] for p, r in P.current_files(root).items()}
    out = []
    by_epoch: dict[int, list[dict]] = defaultdict(list)
    for r in rows:
        by_epoch[(landed[r["path"]].month - 1) // 3 + 1].append(r)
    for epoch, er in by_epoch.items():
        vocab = fit_vocab(er, 15 * k, 200)
        nb = Multinomial(k, len(vocab))
        for r, x in zip(er, vectors(er, vocab)):
            v = nb.votes(x)
            out.append((r["seq"], epoch, v, argmax(v)))
            nb.learn(x, r["label_id"])
    return out


def landing_rows(root: str) -> tuple[list[dict], list[str]]:
    """Every distinct readable landing of a listed mailbox, numbered by (landed_at, file_id)."""
    listed = [r["mailbox"] for r in sorted(P.table(root, "mailboxes"), key=lambda r: r["position"])]
    stops = P.english_stop_words(root)
    found = [r for r in P.distinct_landings(root).values() if r["content"] is not None and r["path"].split("/")[0] in listed]
    labels = [m for m in listed if any(r["path"].split("/")[0] == m for r in found)]
    rows = []
    for seq, r in enumerate(sorted(found, key=lambda r: (r["landed_at"], r["file_id"]))):
        lab = r["path"].split("/")[0]
        body = P.strip_headers(P.decode(r["content"]))
        rows.append(
            {"seq": seq, "file_id": r["file_id"], "path": r["path"], "label": lab, "label_id": labels.index(lab), "body": body,
             "tokens": [t for t in P.tokenize(body) if t not in stops]}
        )
    return rows, labels
