"""Plain Python 32-bit Murmur3 (seed 42), in Spark SQL's variant and in the standard form."""

C1, C2, MASK = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k1(k1):
    k1 = (k1 * C1) & MASK
    k1 = _rotl(k1, 15)
    return (k1 * C2) & MASK


def _mix_h1(h1, k1):
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & MASK


def _fmix(h1, length):
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & MASK
    h1 ^= h1 >> 16
    return h1


def _signed(x):
    return x - (1 << 32) if x & 0x80000000 else x


def _blocks(data, h1):
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i : i + 4], "little")))
    return h1, aligned


def hash_sql(text, seed=42):
    """Each trailing byte is sign-extended and mixed as a whole block."""
    data = text.encode("utf-8")
    h1, aligned = _blocks(data, seed)
    for b in data[aligned:]:
        h1 = _mix_h1(h1, _mix_k1((b - 256 if b > 127 else b) & MASK))
    return _signed(_fmix(h1, len(data)))


def hash_standard(text, seed=42):
    """Trailing bytes form one little-endian block that is mixed into h1 without rotation."""
    data = text.encode("utf-8")
    h1, aligned = _blocks(data, seed)
    tail = data[aligned:]
    if tail:
        h1 ^= _mix_k1(int.from_bytes(tail, "little"))
    return _signed(_fmix(h1, len(data)))
