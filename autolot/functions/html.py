"""Per-page HTML reading: a small tree builder and the selectors the jobs need.

Spark has no HTML parser, so each page is parsed once inside a task (called
from ``mapInArrow``) with the standard library's ``html.parser`` and reduced
to a few short strings; the HTML itself never leaves the scan.  The reader
keeps text-node boundaries, knows void elements, and closes ``li`` and ``p``
implicitly the way browsers do, so pages missing closing tags read the same.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Start tags that close an open <p>.
P_CLOSERS = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
             "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
             "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
             "li", "dd", "dt"}
# Elements that bound the search for an open <li> or <p> to close.
LI_SCOPE_STOP = {"ul", "ol", "menu", "table", "td", "th", "body", "html", "button"}
P_SCOPE_STOP = {"button", "table", "td", "th", "html", "body"}
# A term or description ends the one before it in its list.
LIST_TERMS = {"dt", "dd"}


# A tag that a page cut short ends in: no text, as in browsers.
CUT_TAG = re.compile(r"</?[a-zA-Z][^<>]*\Z")


class Element:
    """An element with its place in the page: ``page.elements[no + 1:end]`` are its
    descendants and ``page.texts[first_text:end_text]`` the text within it."""

    __slots__ = ("tag", "attrs", "classes", "own_texts", "no", "end", "first_text", "end_text")

    def __init__(self, tag: str, attrs: dict[str, str | None], no: int, first_text: int):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.own_texts: list[int] = []
        self.no = no
        self.first_text = first_text
        self.end = self.end_text = -1


class Page(HTMLParser):
    """One page's elements and text nodes in document order, read in a single walk.

    ``error`` is the parser's message if it gave up; what it had read until then
    stands in the lists.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self.error: str | None = None
        self._stack: list[Element] = []
        self._in_text = False
        try:
            self.feed(CUT_TAG.sub("", html))
            self.close()
        except (AssertionError, ValueError, IndexError) as problem:
            self.error = f"{type(problem).__name__}: {problem}"
        self._end(0)

    def _end(self, depth: int) -> None:
        for element in self._stack[depth:]:
            element.end, element.end_text = len(self.elements), len(self.texts)
        del self._stack[depth:]

    def _close_open(self, tags: set[str], stop: set[str]) -> None:
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i].tag in tags:
                self._end(i)
                return
            if self._stack[i].tag in stop:
                return

    def handle_starttag(self, tag, attrs):
        self._in_text = False
        if tag == "li":
            self._close_open({"li"}, LI_SCOPE_STOP)
        if tag in P_CLOSERS:
            self._close_open({"p"}, P_SCOPE_STOP)
        if tag in LIST_TERMS:
            self._close_open(LIST_TERMS, {"dl"})
        element = Element(tag, dict(attrs), len(self.elements), len(self.texts))
        self.elements.append(element)
        if tag in VOID_TAGS:
            element.end, element.end_text = len(self.elements), len(self.texts)
        else:
            self._stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._end(len(self._stack) - 1)

    def handle_endtag(self, tag):
        self._in_text = False
        self._close_open({tag}, set())

    def handle_comment(self, data):
        self._in_text = False

    def handle_data(self, data):
        # The parser hands over a text with a plain "<" in pieces; they are one text node.
        if self._in_text:
            self.texts[-1] += data
        elif data:
            if self._stack:
                self._stack[-1].own_texts.append(len(self.texts))
            self.texts.append(data)
            self._in_text = True

    def within(self, element: Element) -> list[Element]:
        return self.elements[element.no + 1:element.end]

    def text(self, element: Element) -> str:
        return "".join(self.texts[element.first_text:element.end_text])

    def first_text(self, parents: list[Element]) -> str | None:
        """The first text node directly in the first of ``parents`` that has one."""
        first = min((e for e in parents if e.own_texts), key=lambda e: e.no, default=None)
        return self.texts[first.own_texts[0]] if first else None


@dataclass(frozen=True)
class SiteProfile:
    """Where a marketplace's pages keep each field: class names and spec labels."""
    card_class: str = "occasion-item-v2"
    link_class: str = "occasion-link-overlay"
    next_classes: tuple[str, ...] = ("page-item", "next")
    spec_value_class: str = "spec-value"
    linked_value_class: str = "text-end"
    title_class: str = "occasion-title"
    price_class: str = "price"
    seller_box_classes: tuple[str, ...] = ("box", "pro")
    address_class: str = "address"
    phone_id: str = "phone"
    phone_class: str = "phone"
    slide_class: str = "f-carousel__slide"
    slide_attr: str = "data-src"
    description_class: str = "text"
    # Spec labels as they appear on the page, keyed by the raw field they fill.
    labels: dict[str, str] = field(default_factory=lambda: {
        "make_text": "Marque",
        "model_text": "Modèle",
        "generation_text": "Génération",
        "engine_text": "Moteur",
        "cylinder_text": "Cylindrée",
        "registration_text": "Mise en circulation",
        "mileage_text": "Kilométrage",
        "energy_text": "Énergie",
        "gearbox_text": "Boite vitesse",
        "fiscal_text": "Puissance fiscale",
        "color_text": "Couleur extérieure",
        "doors_text": "Nombre de portes",
        "places_text": "Nombre de places",
        "condition_text": "État général",
        "owners_text": "Anciens propriétaires",
        "governorate_text": "Gouvernorat",
        "posted_text": "Date de l'annonce",
    })


DEFAULT_PROFILE = SiteProfile()


def _links(page: Page, profile: SiteProfile) -> dict:
    """Cards with their links, and the next-page link."""
    cards = [e for e in page.elements if profile.card_class in e.classes]
    card_links = []
    for no, card in enumerate(cards, start=1):
        link = next((a for a in page.within(card) if a.tag == "a" and profile.link_class in a.classes), None)
        if link is not None and (href := link.attrs.get("href")):
            card_links.append({"card_no": no, "href": href})
    nexts = (a for li in page.elements if li.tag == "li" and li.classes.issuperset(profile.next_classes)
             for a in page.within(li) if a.tag == "a" and "href" in a.attrs)
    link = next(nexts, None)
    return {"n_cards": len(cards), "cards": card_links, "has_next": link is not None,
            "next_href": (link.attrs["href"] or "") if link is not None else None}


def _details(page: Page, profile: SiteProfile) -> dict:
    """The raw texts of a detail page."""
    items = [(page.text(e), e) for e in page.elements if e.tag == "li"]
    values = {e.no: [v for v in page.within(e) if profile.spec_value_class in v.classes] for _, e in items}

    def labelled(label: str) -> list[Element]:
        return [value for text, item in items if label in text for value in values[item.no]]

    labels = profile.labels
    has_specs = any(profile.spec_value_class in e.classes for e in page.elements)
    raw = {key: page.first_text(labelled(label)) for key, label in labels.items()}
    spec_values = [{"label": label, "value": raw[key]} for key, label in labels.items()]

    def linked(label: str) -> list[Element]:
        marked = [v for v in labelled(label) if profile.linked_value_class in v.classes]
        return marked + [a for v in marked for a in page.within(v) if a.tag == "a"]

    raw["make_text"] = page.first_text(labelled(labels["make_text"]) + linked(labels["make_text"]))
    raw["model_text"] = page.first_text(linked(labels["model_text"]))
    raw["condition_text"] = page.first_text(
        [s for v in labelled(labels["condition_text"]) for s in page.within(v) if s.tag == "span"])

    by_tag: dict[str, list[Element]] = {}
    for element in page.elements:
        by_tag.setdefault(element.tag, []).append(element)
    divs = by_tag.get("div", [])
    raw["title"] = page.first_text([e for e in by_tag.get("h1", []) if profile.title_class in e.classes])
    raw["price_text"] = page.first_text([e for e in divs if profile.price_class in e.classes])
    boxed = [e for box in divs if box.classes.issuperset(profile.seller_box_classes) for e in page.within(box)]
    raw["seller_name"] = page.first_text(
        [s for d in boxed if d.tag == "div" for s in page.within(d) if s.tag == "span"])
    raw["seller_address"] = page.first_text(
        [e for e in boxed if e.tag == "p" and profile.address_class in e.classes])
    raw["phone_nodes"] = [page.texts[t] for e in by_tag.get("a", []) if e.attrs.get("id") == profile.phone_id
                          and profile.phone_class in e.classes for t in e.own_texts]
    raw["image_srcs"] = [e.attrs.get(profile.slide_attr) or "" for e in divs if profile.slide_class in e.classes]
    described = [e for e in by_tag.get("p", []) if profile.description_class in e.classes]
    raw["description"] = " ".join(t for e in described for t in page.texts[e.first_text:e.end_text]) if described else None
    return {"has_specs": has_specs, "spec_values": spec_values, **raw}


def definition_list(html: str, list_class: str) -> list[tuple[str, str | None]]:
    """Terms of the ``dl`` elements of a class, each with the text of the description right after it (else None)."""
    page = Page(html)
    found = []
    for facts in (e for e in page.elements if e.tag == "dl" and list_class in e.classes):
        for term in (e for e in page.within(facts) if e.tag == "dt"):
            value = page.elements[term.end] if term.end < facts.end else None
            found.append((page.text(term), page.text(value) if value is not None and value.tag == "dd" else None))
    return found


def page_features(html: str, profile: SiteProfile = DEFAULT_PROFILE, links_only: bool = False) -> dict:
    """What the jobs read from one page, as short strings and lists.

    ``links_only`` leaves out the detail fields; ``parse_error`` tells that the page
    could be read in part only.
    """
    page = Page(html)
    details = {} if links_only else _details(page, profile)
    return {**_links(page, profile), **details, "parse_error": page.error}
