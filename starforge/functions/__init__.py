"""Column expressions shared by the operators; all run inside the JVM."""

from .text import normalize_email, title_case, trim_spaces, truncate_to_width
