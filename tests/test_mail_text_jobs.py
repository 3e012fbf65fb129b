"""Mail text jobs on the odd tables (repeats, NULL content, Latin-1, CRLF, hidden names)
against plain-Python statements of the same rules."""

from collections import Counter

from mailsift.plans import mail
from mailsift.sources import mail as sources
from tests import reference_python as P
from tests.compare import assert_same_rows


def bodies(root):
    return {fid: P.strip_headers(P.decode(r["content"])) for fid, r in P.distinct_landings(root).items() if r["content"] is not None}


def test_strip_headers(spark, odd):
    assert_same_rows(mail.strip_headers(spark, odd), list(bodies(odd).items()))


def test_split_words(spark, odd):
    exp = [(f, i, w) for f, b in bodies(odd).items() for i, w in enumerate(P.split_words(b))]
    assert_same_rows(mail.split_words(spark, odd), exp)


def test_split_whitespace(spark, odd):
    exp = [(f, i, w) for f, b in bodies(odd).items() for i, w in enumerate(P.split_whitespace(b))]
    assert_same_rows(mail.split_whitespace(spark, odd), exp)


def test_tokenize_and_stopwords(spark, odd):
    toks = {f: P.tokenize(b) for f, b in bodies(odd).items()}
    assert_same_rows(mail.tokenize(spark, odd), [(f, t) for f, t in toks.items()])
    stops = P.english_stop_words(odd)
    assert_same_rows(mail.remove_stopwords(spark, odd), [(f, [w for w in t if w not in stops]) for f, t in toks.items()])


def test_running_word_count(spark, odd):
    seen: Counter = Counter()
    exp = []
    for f, b in sorted(bodies(odd).items()):
        for i, w in enumerate(P.split_words(b)):
            seen[w] += 1
            exp.append((f, i, w, seen[w]))
    assert_same_rows(mail.running_word_count(spark, odd), exp)


def current_bodies(root):
    return {
        p: P.strip_headers(P.decode(r["content"])) for p, r in P.current_files(root).items() if r["content"] is not None
    }


def test_mailbox_word_count(spark, odd):
    c = Counter(w for b in current_bodies(odd).values() for w in P.split_words(b))
    assert_same_rows(mail.mailbox_word_count(spark, odd), list(c.items()))


def test_print_mail_bodies(spark, odd):
    assert_same_rows(sources.print_mail_bodies(spark, odd), list(current_bodies(odd).items()))


def test_read_files(spark, odd):
    exp = [(f, r["path"], P.decode(r["content"])) for f, r in P.distinct_landings(odd).items() if r["content"] is not None]
    assert_same_rows(sources.read_files(spark, odd), exp)


def test_read_lines(spark, odd):
    exp = [
        (p, i + 1, line)
        for p, r in P.current_files(odd).items()
        if r["content"] is not None
        for i, line in enumerate(P.split_lines(P.decode(r["content"])))
    ]
    assert_same_rows(sources.read_lines(spark, odd), exp)


def test_read_mailboxes(spark, odd):
    listed = {r["mailbox"] for r in P.table(odd, "mailboxes")}
    exp = [(p, p.split("/")[0], b) for p, b in current_bodies(odd).items() if p.split("/")[0] in listed]
    assert_same_rows(sources.read_mailboxes(spark, odd), exp)


def test_mailbox_term_counts(spark, odd):
    listed = {r["mailbox"] for r in P.table(odd, "mailboxes")}
    stops = P.english_stop_words(odd)
    n: Counter = Counter()
    files: Counter = Counter()
    for p, b in current_bodies(odd).items():
        mb = p.split("/")[0]
        if mb not in listed:
            continue
        toks = [t for t in P.tokenize(b) if t not in stops]
        n.update((mb, t) for t in toks)
        files.update((mb, t) for t in set(toks))
    assert_same_rows(mail.mailbox_term_counts(spark, odd), [(mb, t, c, files[(mb, t)]) for (mb, t), c in n.items()])
