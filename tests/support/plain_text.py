from os.path import commonprefix


def edit_distance(a: str, b: str, limit: int) -> int:
    """Compute the Levenshtein distance by brute force. If it exceeds ``limit``, return some value above ``limit``."""
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b:
        return len(a) + len(b)
    if limit == 0 or abs(len(a) - len(b)) > limit:
        return limit + 1
    return 1 + min(
        edit_distance(x, y, limit - 1)
        for x, y in [(a[1:], b[1:]), (a[1:], b), (a, b[1:])]
    )
