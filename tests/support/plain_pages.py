"""Reference helpers for parsing pages and deriving outcomes from a tree built by the standard library HTML parser."""

from collections import defaultdict

TABLE_IDS = ["AutoNumber3", "AutoNumber4", "AutoNumber5"]


class Element:
    def __init__(self, name, element_id):
        self.name = name
        self.id = element_id
        self.children = []

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()

    def elements(self, name=None):
        return [
            node
            for node in self.descendants()
            if isinstance(node, Element) and name in (None, node.name)
        ]

    def text(self):
        return "".join(
            node.strip() for node in self.descendants() if isinstance(node, str)
        )


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_fields(row, *names, **extra_fields):
    return {**{name: row[name] for name in names}, **extra_fields}
