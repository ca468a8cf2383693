"""Reading stored members of ZIP archives in place, by range reads."""

from __future__ import annotations

import struct
from dataclasses import dataclass

from pyarrow import NativeFile

_END, _END64, _LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
_ENTRY, _LOCAL = b"PK\x01\x02", b"PK\x03\x04"
_FULL = 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header: int


class ZipArchive:
    """The central directory of an archive, also of one in ZIP64 format.

    Members are read where they lie, which needs them stored without
    compression; nothing is extracted.
    """

    def __init__(self, file: NativeFile):
        self._file = file
        self.members = {m.name: m for m in self._directory()}

    def _directory(self) -> list[Member]:
        size = self._file.size()
        # The end record has 22 bytes and a comment of up to 65,535.
        tail_at = max(0, size - 22 - 65_535)
        tail = self._file.read_at(size - tail_at, tail_at)
        end = tail.rfind(_END)
        if end < 0:
            raise ValueError("not a ZIP archive")
        entries, length, start = struct.unpack_from("<HII", tail, end + 10)
        locator = self._file.read_at(20, tail_at + end - 20) if tail_at + end >= 20 else b""
        if locator[:4] == _LOCATOR64:
            (at,) = struct.unpack_from("<Q", locator, 8)
            record = self._file.read_at(56, at)
            if record[:4] != _END64:
                raise ValueError("damaged ZIP64 directory")
            entries, length, start = struct.unpack_from("<QQQ", record, 32)
        return self._entries(self._file.read_at(length, start), entries)

    @staticmethod
    def _entries(directory: bytes, count: int) -> list[Member]:
        members, at = [], 0
        for _ in range(count):
            if directory[at : at + 4] != _ENTRY:
                raise ValueError("damaged ZIP directory")
            (method,) = struct.unpack_from("<H", directory, at + 10)
            packed, size, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            (header,) = struct.unpack_from("<I", directory, at + 42)
            begin = at + 46
            title = directory[begin : begin + name].decode("utf-8")
            fields = directory[begin + name : begin + name + extra]
            while len(fields) >= 4:
                kind, length = struct.unpack_from("<HH", fields)
                if kind == 1:  # the 64-bit values of those that are full, in this order
                    wide = [v for (v,) in struct.iter_unpack("<Q", fields[4 : 4 + length // 8 * 8])]
                    size = wide.pop(0) if size == _FULL else size
                    packed = wide.pop(0) if packed == _FULL else packed
                    header = wide.pop(0) if header == _FULL else header
                fields = fields[4 + length :]
            members.append(Member(title, method, size, header))
            at = begin + name + extra + comment
        return members

    def read(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes of a stored member from ``start`` on."""
        member = self.members[name]
        if member.method:
            raise ValueError(f"{name} is compressed and can't be read in place")
        local = self._file.read_at(30, member.header)
        if local[:4] != _LOCAL:
            raise ValueError(f"damaged header of {name}")
        begin = member.header + 30 + sum(struct.unpack_from("<HH", local, 26))
        length = member.size - start if length is None else min(length, member.size - start)
        return self._file.read_at(max(length, 0), begin + start)
