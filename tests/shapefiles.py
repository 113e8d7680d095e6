"""Builders of small shapefile sets and archives that the tests make up."""

import io
import struct
import zipfile


def shp(shapes, kind=1, declared_extra=0):
    """A ``.shp`` of records: a point ``(x, y)``, a list of rings for polygons, or None for a null shape."""
    body = b""
    for i, shape in enumerate(shapes):
        if shape is None:
            content = struct.pack("<i", 0)
        elif kind == 1:
            content = struct.pack("<idd", 1, *shape)
        else:
            starts = [sum(map(len, shape[:k])) for k in range(len(shape))]
            points = [c for ring in shape for point in ring for c in point]
            content = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(shape), len(points) // 2) + struct.pack(f"<{len(shape)}i", *starts) + struct.pack(f"<{len(points)}d", *points)
        body += struct.pack(">ii", i + 1, len(content) // 2) + content
    length = (100 + len(body)) // 2 + declared_extra
    return struct.pack(">i", 9994) + b"\x00" * 20 + struct.pack(">i", length) + struct.pack("<ii", 1000, kind) + b"\x00" * 64 + body


def dbf(names, records, encoding="latin-1", width=20):
    header = 32 + 32 * len(names) + 1
    out = struct.pack("<BBBBIHH", 3, 24, 1, 1, len(records), header, 1 + width * len(names)) + b"\x00" * 20
    for name in names:
        out += name.encode("ascii").ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width, 0]) + b"\x00" * 14
    out += b"\x0d"
    return out + b"".join(b" " + b"".join(str(v).encode(encoding).ljust(width)[:width] for v in r) for r in records)


def zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return buffer.getvalue()
