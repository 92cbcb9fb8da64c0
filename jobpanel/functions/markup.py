"""Extract raw strings from an HTML page.

Captured pages are not valid XML, so Spark's ``xpath`` functions reject them, and regular expressions cannot
match nested elements. This is the only extraction step that runs in Python: a tree of ``Field`` objects
locates the strings, and column expressions handle all type conversion and default values.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from html import unescape

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from jobpanel.functions.text import WHITE_SPACE

# HTML void elements, which never have an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# On truncated pages, each branch consumes the remaining input instead of failing, so matching takes linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style)(?=[\s/>]) (?:[^<]++|<(?!/\1[\s/>]))*+ [^>]*+>?
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?)
           | !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
# Require the semicolon for entities in attributes; otherwise ``&reg`` in ``?a=1&region=2`` would be decoded.
_ENTITY_PATTERN = re.compile(r"&#?\w+;")
# Cap at eight digits, already beyond the Unicode range; thousands would exceed Python's int conversion limit.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text


@dataclass(frozen=True)
class TagSelector:
    """Selects the first element whose tag is in the space-separated ``names``, or all matches if ``each`` is set.

    If ``classes`` contains a space, it must equal the trimmed class attribute. A single class may appear anywhere in
    the class list, or must come first if ``leading`` is set. ``having`` is a required attribute as (name, value).
    """

    names: str
    classes: str = ""
    leading: bool = False
    having: tuple[str, str] | None = None
    each: bool = False

    @cached_property
    def name_list(self) -> list[str]:
        return self.names.split()

    @cached_property
    def usual_tail(self) -> str | None:
        """The text after the name in a start tag with only these classes, used as a fast path that skips parsing."""
        is_simple = not self.having and re.fullmatch(
            r"[\w-]+(?: [\w-]+)*", self.classes
        )
        return f' class="{self.classes}">' if is_simple else None

    def accepts(self, attributes: dict[str, str]) -> bool:
        if self.having and attributes.get(self.having[0]) != self.having[1]:
            return False
        class_attr = attributes.get("class", "")
        if not self.classes or class_attr.strip() == self.classes:
            return True
        return self.classes in class_attr.split()[: 1 if self.leading else None]


class HtmlPage:
    """An HTML page parsed into a flat tag list. Elements are identified by start tag index; -1 is the document root."""

    def __init__(self, html: str):
        parts = _MARKUP_PATTERN.split(html)
        self._texts = parts[0::4]
        self._tails = parts[3::4]
        self._ends: dict[int, int] = {}
        self._starts: dict[str, list[int]] = defaultdict(list)
        stack, depths = [], defaultdict(int)
        for position, (name, tail) in enumerate(zip(parts[2::4], self._tails)):
            if name is None or tail[-1:] != ">":
                continue
            name = name.lower()
            if name[0] != "/":
                self._starts[name].append(position)
                if name in _VOID_TAGS:
                    self._ends[position] = position
                else:
                    stack.append((name, position))
                    depths[name] += 1
            elif depths[name := name[1:]]:
                closed_tag = None
                while closed_tag != name:
                    closed_tag, start = stack.pop()
                    depths[closed_tag] -= 1
                    self._ends[start] = position

    def _end(self, element: int) -> int:
        return self._ends.get(element, len(self._tails))

    def attributes(self, element: int) -> dict[str, str]:
        attrs = {}
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            self._tails[element]
        ):
            value = double_quoted or single_quoted or unquoted
            if "&" in value:
                value = _ENTITY_PATTERN.sub(
                    lambda entity: _decode_entities(entity[0]), value
                )
            attrs.setdefault(name.lower(), value)
        return attrs

    def text(self, element: int) -> str:
        text_nodes = self._texts[element + 1 : self._end(element) + 1]
        text = "".join(text_nodes)
        return (
            "".join(map(_decode_entities, text_nodes)) if "&" in text else text
        ).strip(WHITE_SPACE)

    def find(self, scope: int, selector: TagSelector) -> list[int]:
        """Return the elements within ``scope`` that match ``selector``, in document order."""
        matches = []
        end = self._end(scope)
        tails = self._tails
        search_text = selector.having[1] if selector.having else selector.classes
        for name in selector.name_list:
            starts = self._starts[name]
            for element in (
                starts
                if scope < 0
                else starts[bisect_right(starts, scope) : bisect_left(starts, end)]
            ):
                tail = tails[element]
                if search_text not in tail and "&" not in tail:
                    continue
                if (
                    not search_text
                    or tail == selector.usual_tail
                    or selector.accepts(self.attributes(element))
                ):
                    matches.append(element)
                    if not selector.each:
                        break
        return (
            matches
            if len(matches) < 2
            else sorted(matches)[: None if selector.each else 1]
        )


class Field:
    """A value to extract at a selector path: the element's text, an ``attribute``, or nested ``fields``.

    The value is a list if any selector in the path sets ``each``. Otherwise it is the first match, or null if none.
    """

    def __init__(
        self, *path: TagSelector, attribute: str | None = None, **fields: "Field"
    ):
        self._path = path
        self._attribute = attribute
        self._fields = fields
        self._many = any(selector.each for selector in path)

    @property
    def data_type(self) -> DataType:
        struct_fields = [
            StructField(name, field.data_type) for name, field in self._fields.items()
        ]
        item_type = StructType(struct_fields) if struct_fields else StringType()
        return ArrayType(item_type) if self._many else item_type

    def read(self, page: HtmlPage, scope: int = -1) -> str | dict | list | None:
        elements = [scope]
        for selector in self._path:
            if len(elements) == 1:
                elements = page.find(elements[0], selector)
            else:
                elements = sorted(
                    {
                        descendant
                        for ancestor in elements
                        for descendant in page.find(ancestor, selector)
                    }
                )
        if self._many:
            return [self._value(page, element) for element in elements]
        return self._value(page, elements[0]) if elements else None

    def _value(self, page: HtmlPage, element: int) -> str | dict | None:
        if self._fields:
            return {
                name: field.read(page, element) for name, field in self._fields.items()
            }
        return (
            page.attributes(element).get(self._attribute)
            if self._attribute
            else page.text(element)
        )
