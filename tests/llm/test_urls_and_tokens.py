import random

import numpy as np

from jobtrail.llm.token_counts import document_token_counts
from jobtrail.llm.url_filter import EXAMPLE_RULES, host_links, judge_urls


def page(i, url, *links):
    return (i, url, "".join(f'<p><a class="x" href="{link}">there</a>' for link in links))


def test_rules_and_link_graph(spark):
    # Invented hosts.
    rows = [page(1, "https://Shop.Example.COM/de/1?x"), page(2, "http://a.example.net/en/2"), page(3, "http://a.example.net/fr/2#top"),
            page(4, "http://good.org/fr/"), page(5, "http://b.com/x", "http://bad.net/", "http://bad.net/2", "http://worse.net"),
            page(6, "http://c.com/x", "/home", "http://good.org/"), page(7, "no url"), page(8, None), page(9, "x://notnet/"),
            (10, "http://bad.net/", None), page(12, "http://plain.org?a/b"), page(11, "http://worse.net/1")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), EXAMPLE_RULES).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("shop.example.com", "/de/1", "example.com/de/", "block")
    assert (found[2].rule, found[2].verdict) == ("example.net/en/", "allow")
    assert (found[3].rule, found[3].verdict) == ("net/", "block")
    assert (found[4].rule, found[4].verdict) == ("org/fr/", "allow")
    assert found[5].rule is None and found[5].verdict == "block", "it only links to blocked hosts"
    assert found[6].verdict == found[9].verdict == "allow" and found[9].rule is None
    assert [(found[i].host, found[i].path) for i in (7, 8)] == [("", ""), ("", "")]
    assert found[10].verdict == "block" and found[12].path == ""
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), EXAMPLE_RULES).count() == 0


def test_blocked_hosts_that_link_out(spark):
    # Invented hosts. The blocked one links to itself and to others, as ordinary pages do.
    rows = [page(1, "http://bad.net/", "/more", "http://fine.com/"), page(2, "http://bad.net/more", "/", "http://fine.com/"),
            page(3, "http://fan.com/", "http://bad.net/"), page(4, "http://fine.com/", "/home")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), EXAMPLE_RULES).collect()}
    assert found[3].rule is None and found[3].verdict == "block", "it only links to a blocked host"
    assert found[4].verdict == "allow" and found[1].distrust == 1


def test_links_with_and_without_quotes(spark):
    # Invented hosts.
    html = """<a href=http://a.com/x>1</a> <A class=b HREF = http://b.com id=2>2</A> <a href='http://c.com/y z'>3</a>
              <a href=" http://d.com">4</a> <a href="">5</a> <a href=>6</a> <a name=7>http://e.com</a>"""
    pages = spark.createDataFrame([("own.com", html)], "host string, html string")
    found = {r.target: r.share for r in host_links(pages).filter("source = 'own.com'").collect()}
    assert found == {"a.com": 0.2, "b.com": 0.2, "c.com": 0.2, "own.com": 0.4}


def test_token_counts_across_blocks(spark, scratch):
    rng, expected = random.Random(3), {}
    for name, last_open in (("a", False), ("b", True), ("c", False)):
        lengths = [rng.choice((0, 1, 3, 50)) for _ in range(40)] if name != "c" else []
        tokens = [t for n in lengths for t in [*(rng.randrange(9) for _ in range(n)), 9]]
        if last_open:
            tokens += [1, 2]
            lengths.append(2)
        np.array(tokens, "<u2").tofile(f"{scratch}/{name}.bin")
        expected |= {(name, i): n for i, n in enumerate(lengths)}
    for block_bytes in (2, 14, 101, 1 << 20):
        found = document_token_counts(spark, scratch, separator=9, block_bytes=block_bytes).collect()
        assert len(found) == len(expected)
        assert {(r.path[-5], r.document): r.n_tokens for r in found} == expected
