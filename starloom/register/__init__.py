"""Declarative definitions for the health facility register: fields, cleaning rules, star schema."""
