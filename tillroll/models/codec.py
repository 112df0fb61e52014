"""Image conversion using Pillow, an optional dependency that must be installed on executors."""

import io
from importlib.util import find_spec

from tillroll.operators.images import Converter


def codec_installed() -> bool:
    """Return whether this interpreter has the dependencies for :func:`pillow_converter`."""
    return all(find_spec(module) for module in ("PIL", "pillow_heif"))


def pillow_converter(quality: int = 90) -> Converter:
    """Create a converter that re-encodes HEIC, WEBP and other images as RGB JPEG.

    The converter raises if an image cannot be decoded, and ingestion records the error on that
    row. It raises ``ImportError`` if the ``images`` extra is not installed.
    """

    def to_jpeg(content: bytes) -> bytes:
        import pillow_heif
        from PIL import Image

        pillow_heif.register_heif_opener()
        with Image.open(io.BytesIO(content)) as image, io.BytesIO() as buffer:
            image.convert("RGB").save(buffer, format="JPEG", quality=quality)
            return buffer.getvalue()

    return to_jpeg
