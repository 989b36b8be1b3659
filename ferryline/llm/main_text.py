"""Main text of web pages by wrapper induction.

For each host a wrapper is learned from a bounded sample of its pages. They are parsed into trees
and aligned with one of them by simple tree matching. Text that stays the same at its place is
template, and the element that holds most of what varies is the content slot. Every page of the host
is then aligned with the wrapper. Its text is what stands in the slot, without template at the slot's
ends and without menus, notices, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferryline.sources.workspace import saved

#: Pages that a host's wrapper is learned from: those whose hashes come first.
SAMPLE_PAGES = 60
#: Pages, and bytes of them, that one task takes of a host at a time. They don't change any result.
GROUP_PAGES, GROUP_BYTES = 400, 64 << 20
#: A text is template if this share of the sample's pages, and at least so many, have it in one place.
CONSTANT_SHARE, CONSTANT_PAGES = 0.6, 5
#: Elements inside one another up to which a page's tree is kept; the text of deeper ones hangs there.
DEPTH = 200

# Elements that are no asides, whatever their class says.
_CONTENT_TAGS = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never hold an article's text.
_ASIDE_TAGS = frozenset("head nav footer aside form script style noscript template iframe object svg button select "
                        "textarea dialog menu".split())
# Words in class, id and role that mark the parts around an article.
_ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                         "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter "
                         "notice popup promo related replies search share sidebar social sponsor sponsored subscribe "
                         "toolbar widget".split())
# Elements that continue the line of text they stand in.
_INLINE_TAGS = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                         "strike strong sub sup time tt u var wbr".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the second kind ends where one of the first begins.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


class Node:
    """An element with its children, or a block of text (tag '#text'). `fixed` are the children that
    hold a text which the pages have in common; only these are aligned. `path` names the elements
    around it by tag and class, without numbers; `heading` says that a text stands in a heading."""

    __slots__ = ("tag", "aside", "children", "text", "form", "fixed", "path", "heading")

    def __init__(self, tag: str, aside: bool = False, text: str = "", path: str = "", heading: bool = False):
        self.tag, self.aside, self.text, self.path, self.heading = tag, aside, text, path, heading
        self.children, self.form, self.fixed = [], "", []

    def blocks(self, asides: bool = False):
        """Text blocks in page order."""
        if self.aside and not asides:
            return
        if self.tag == "#text":
            yield self
        for child in self.children:
            yield from child.blocks(asides)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.line = [Node("#page")], []
        self.counts = Counter()
        #: For each open element, the inline elements open in it that have no node of their own.
        self.inline = [Counter()]

    def add(self, node: Node):
        if len(self.open) > DEPTH:
            node.aside |= self.open[-1].aside
        if len(self.open) <= DEPTH or node.tag == "#text":
            self.open[min(len(self.open), DEPTH) - 1].children.append(node)

    def close_last(self):
        self.inline.pop()
        self.counts[self.open.pop().tag] -= 1

    def end_line(self):
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.add(Node("#text", text=text, heading=any(self.counts[h] for h in _HEADINGS)))

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            self.line.append(" ")
            if tag == "hr":
                self.end_line()
            return
        words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split("[^a-z0-9]+", v.lower())}
        aside = tag not in _CONTENT_TAGS and (tag in _ASIDE_TAGS or not _ASIDE_WORDS.isdisjoint(words))
        if tag in _INLINE_TAGS and not aside:
            self.inline[-1][tag] += 1
            return
        self.end_line()
        if not self.counts["article"] and tag not in _CONTENT_TAGS:
            aside |= tag == "header" or "header" in words
        while self.open[-1].tag in _ENDS.get(tag, {"p"} if tag not in _INLINE_TAGS else ()):
            self.close_last()
        if tag == "main" or tag == "article" and words.isdisjoint(("comment", "reply")):
            for outer in self.open:
                # What holds the article is no aside, but for elements that never do.
                outer.aside &= outer.tag in _ASIDE_TAGS and outer.tag != "form"
        label = " ".join([tag, *sorted(w for w in words if not any(c.isdigit() for c in w))])
        node = Node(tag, aside, path=f"{self.open[-1].path}>{label}" if len(self.open) < DEPTH else "")
        self.add(node)
        self.open.append(node)
        self.inline.append(Counter())
        self.counts[tag] += 1

    def handle_endtag(self, tag):
        if self.inline[-1][tag]:
            self.inline[-1][tag] -= 1
        elif self.counts[tag]:
            self.end_line()
            while self.open[-1].tag != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data):
        self.line.append(data)


def parsed(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.end_line()
    return builder.open[0]


class Wrapper:
    """What the pages of one host have in common: a page as model, the texts that most pages share,
    which of the model's text blocks are template, and the path of the content slot."""

    def __init__(self, model: str, common: list[str], template: list[int], slot: str):
        self.html, self.common, self.places, self.slot = model, set(common), template, slot
        self.matches: dict[tuple[str, str], tuple[int, list[tuple[int, int]]]] = {}
        self.template: set[int] = set()
        if self.common:
            self.model = parsed(model)
            self.set_forms(self.model)
            blocks = list(self.model.blocks(asides=True))
            self.template = {id(blocks[k]) for k in template}

    @classmethod
    def learned(cls, pages: list[str]) -> "Wrapper":
        """The wrapper of a sample of pages, in whatever order they come."""
        trees = {html: parsed(html) for html in sorted(set(pages))}
        different = {tuple(b.text for b in p.blocks(asides=True)): html for html, p in trees.items()}
        count = Counter(text for texts in different for text in set(texts))
        least = max(CONSTANT_PAGES, CONSTANT_SHARE * len(different))
        common = {text for text, n in count.items() if n >= least}
        model = max(different, key=lambda texts: (sum(t in common for t in texts), -len(texts), texts), default=())
        wrapper = cls(different.get(model, ""), sorted(common), [], "")
        if common:
            for html in different.values():
                wrapper.set_forms(trees[html])
            places = Counter(id(own) for html in different.values() for own, _ in wrapper.aligned(wrapper.model, trees[html]))
            wrapper.places = [k for k, b in enumerate(wrapper.model.blocks(asides=True)) if places[id(b)] >= least]
            wrapper = cls(wrapper.html, sorted(common), wrapper.places, "")
        slots = Counter(own_region(trees[html], wrapper.constant(trees[html])).path for html in different.values())
        if slots:
            slot, n = min(slots.items(), key=lambda item: (-item[1], item[0]))
            wrapper.slot = slot if 2 * n > len(different) and n >= CONSTANT_PAGES else ""
        return wrapper

    def set_forms(self, node: Node) -> str:
        """A node's form: its common texts and the elements around them; empty without such texts."""
        if node.tag == "#text":
            node.form = f"={node.text}" if node.text in self.common else ""
        else:
            node.fixed = [c for c in node.children if self.set_forms(c)]
            node.form = f"<{node.tag}{''.join(c.form for c in node.fixed)}>" if node.fixed else ""
        return node.form

    def match(self, a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
        """Simple tree matching: the most pairs of equal nodes in equal order, and which children pair.
        Children that are alike at both ends pair at once, so long lists of one text cost little."""
        if a.tag != b.tag or (a.tag == "#text" and a.form != b.form):
            return 0, []
        if (a.form, b.form) not in self.matches:
            shorter = min(len(a.fixed), len(b.fixed))
            head = next((k for k in range(shorter) if a.fixed[k].form != b.fixed[k].form), shorter)
            tail = next((k for k in range(shorter - head) if a.fixed[-1 - k].form != b.fixed[-1 - k].form), shorter - head)
            pairs = [(k, k) for k in range(head)] + [(len(a.fixed) - k, len(b.fixed) - k) for k in range(1, tail + 1)]
            size = 1 + sum(self.match(a.fixed[i], b.fixed[j])[0] for i, j in pairs)
            own, other = a.fixed[head:len(a.fixed) - tail], b.fixed[head:len(b.fixed) - tail]
            rows = [[0] * (len(other) + 1)]
            for x in own:
                row = [0]
                for j, y in enumerate(other):
                    row.append(max(row[j], rows[-1][j + 1], rows[-1][j] + self.match(x, y)[0]))
                rows.append(row)
            i, j = len(own), len(other)
            while i and j:
                if rows[i][j] == rows[i - 1][j]:
                    i -= 1
                elif rows[i][j] == rows[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((head + i, head + j))
            self.matches[a.form, b.form] = size + rows[-1][-1], pairs
        return self.matches[a.form, b.form]

    def aligned(self, a: Node, b: Node):
        """Pairs of aligned text blocks."""
        if a.tag == "#text":
            yield a, b
        for i, j in self.match(a, b)[1]:
            yield from self.aligned(a.fixed[i], b.fixed[j])

    def constant(self, page: Node) -> set[int]:
        """The blocks of a page that are template."""
        if not self.template:
            return set()
        self.set_forms(page)
        return {id(b) for a, b in self.aligned(self.model, page) if id(a) in self.template}


def _regions(node: Node, tags: tuple[str, ...]):
    if not node.aside:
        if node.tag in tags:
            yield node
        else:
            for child in node.children:
                yield from _regions(child, tags)


def _varying(node: Node, constant: set[int]) -> int:
    return sum(len(b.text) for b in node.blocks() if id(b) not in constant)


def own_region(page: Node, constant: set[int]) -> Node:
    """The element that seems to hold a page's content: the article with the most varying text, else
    such a main element, else the innermost element with most of the varying text."""
    for tag in ("article", "main"):
        if found := list(_regions(page, (tag,))):
            region = max(found, key=lambda n: _varying(n, constant))
            if _varying(region, constant) or not _varying(page, constant):
                return region
    whole, region, inner = _varying(page, constant), page, page
    while inner is not None:
        region = inner
        # An element with one block is a paragraph, unless there is hardly any text beside it.
        inner = next((c for c in region.children if c.children and _varying(c, constant) * 2 > whole
                      and (len(list(c.blocks())) > 1 or _varying(c, constant) * 10 > whole * 9)), None)
    return region


def _with_path(node: Node, path: str):
    if not node.aside and path.startswith(node.path):
        if node.path == path:
            yield node
        for child in node.children:
            if child.tag != "#text":
                yield from _with_path(child, path)


def main_blocks(page: Node, wrapper: Wrapper) -> list[str]:
    """The text blocks of a page's content slot. Template at its start and end goes, but for headings;
    what stands between content stays. A slot that is all template stays whole."""
    constant = wrapper.constant(page)
    slots = list(_with_path(page, wrapper.slot)) if wrapper.slot else []
    region = max(slots, key=lambda n: _varying(n, constant), default=None)
    if region is None or not _varying(region, constant):
        region = own_region(page, constant)
    blocks = list(region.blocks())
    own = [k for k, b in enumerate(blocks) if id(b) not in constant or b.heading]
    if any(id(b) not in constant for b in blocks):
        blocks = blocks[own[0]:own[-1] + 1]
    return [b.text for b in blocks]


def _learn(table: pa.Table) -> pa.Table:
    wrapper = Wrapper.learned([h or "" for h in table["html"].to_pylist()])
    return pa.table([table["host"][:1], pa.array([wrapper.html]), pa.array([sorted(wrapper.common)], pa.list_(pa.string())),
                     pa.array([wrapper.places], pa.list_(pa.int32())), pa.array([wrapper.slot])],
                    names=["host", "model", "common", "template", "slot"])


def _extract(pages: pa.Table, wrappers: pa.Table) -> pa.Table:
    wrapper = Wrapper(*(wrappers[c][0].as_py() for c in ("model", "common", "template", "slot"))) if len(pages) else None
    texts = ["\n\n".join(main_blocks(parsed(h or ""), wrapper)) for h in pages["html"].to_pylist()]
    return pa.table([pages["page_id"], pages["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url and text.

    A block of text is one line with single spaces, and blocks are joined by an empty line. A null
    or empty html, and one without content, gives an empty text. Pages without a host in their url
    are taken as pages of one host. Repeated rows come back as often as they came. Other columns
    are ignored. A host's wrapper depends on its pages alone, not on how they are dealt to tasks.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://([^/:?#]+)", 1)).alias("host"),
                        F.xxhash64("page_id", "url").alias("place"))
    first = Window.partitionBy("host").orderBy("place")
    sampled = (rows.select("host", "place").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_PAGES)
               .select("host", "place"))
    wrappers = saved(rows.join(sampled, ["host", "place"]).select("host", "place", "html").dropDuplicates(["host", "place"])
                     .groupBy("host").applyInArrow(_learn, "host string, model string, common array<string>, template array<int>, slot string"),
                     "wrappers")
    size = F.greatest(F.ceil(F.count("*") / GROUP_PAGES), F.ceil(F.sum(F.octet_length("html")) / GROUP_BYTES), F.lit(1))
    groups = saved(rows.groupBy("host").agg(size.cast("int").alias("groups")), "host-sizes")
    dealt = (rows.withColumn("chance", F.rand(3)).join(groups, "host")
             .select("host", "page_id", "url", "html", F.expr("cast(floor(chance * groups) as int)").alias("part")))
    models = (wrappers.join(groups.toDF("host", "parts"), "host")
              .select("host", "model", "common", "template", "slot", F.expr("explode(sequence(0, parts - 1))").alias("part")))
    return (dealt.groupBy("host", "part").cogroup(models.groupBy("host", "part"))
            .applyInArrow(_extract, "page_id long, url string, text string"))
