"""The declared schema of an export: its tables, columns and foreign keys."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_element_at


@dataclass(frozen=True)
class TableSpec:
    """Schema of an exported table. ``title`` is the file stem; ``columns`` are in output order."""

    title: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.title.lower()

    @property
    def file_name(self) -> str:
        return f"{self.title}.csv"


@dataclass(frozen=True)
class ExportSpec:
    """The files that every dataset is expected to deliver."""

    tables: tuple[TableSpec, ...]
    sep: str = "|"
    version_file: str = "Last_update.csv"

    @classmethod
    def of(cls, tables: dict[str, str], **options: str) -> ExportSpec:
        """Build a spec from ``{table title: whitespace-separated column names}``."""
        specs = (
            TableSpec(title, tuple(columns.split()))
            for title, columns in tables.items()
        )
        return cls(tuple(specs), **options)

    @classmethod
    def from_json(cls, text: str) -> ExportSpec:
        """Build a spec from JSON such as ``{"tables": {"Parts": "id name"}, "sep": ";"}``."""
        return cls.of(**json.loads(text))

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    @property
    def file_names(self) -> list[str]:
        return [table.file_name for table in self.tables]

    def table(self, name: str) -> TableSpec:
        """Return the table spec with the given lowercase name."""
        if name not in self.names:
            raise KeyError(
                f"{name!r} is not a declared table; choose from {self.names}"
            )
        return self.tables[self.names.index(name)]

    def only(self, *names: str) -> ExportSpec:
        """Return a copy restricted to the named tables, so that a job reads only what it needs."""
        return replace(self, tables=tuple(self.table(name) for name in names))

    def table_of(self, file_name: Column) -> Column:
        """Return the table name for a file, or null if the file is not declared."""
        return look_up(dict(zip(self.file_names, self.names)), file_name)

    def columns_of(self, table_name: Column) -> Column:
        """Return a table's declared column names as an array."""
        columns = {table.name: table.columns for table in self.tables}
        return look_up(columns, table_name, "array<string>")


def look_up(mapping: dict, key: Column, value_type: str = "string") -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    map_literal = F.from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return try_element_at(map_literal, key)


# The tables in a game's rule export and the columns selected from each.
RULE_EXPORT = ExportSpec.of(
    {
        "Factions": "id name link",
        "Source": "id type name edition version errata_date errata_link",
        "Stratagems": "id name type cp_cost turn phase detachment_id description",
        "Abilities": "id name description faction_id",
        "Enhancements": "id name cost detachment_id description",
        "Detachments": "id faction_id name",
        "Detachment_abilities": "id detachment_id name description",
        "Datasheets": (
            "id name faction_id source_id role loadout transport leader_footer "
            "damaged_w damaged_description link"
        ),
        "Datasheets_abilities": (
            "datasheet_id line ability_id model name description type parameter"
        ),
        "Datasheets_keywords": "datasheet_id keyword model is_faction_keyword",
        "Datasheets_models": (
            "datasheet_id line name M T Sv inv_sv inv_sv_descr W Ld OC base_size base_size_descr"
        ),
        "Datasheets_wargear": (
            "datasheet_id line line_in_wargear dice name description range type A BS_WS S AP D"
        ),
        "Datasheets_unit_composition": "datasheet_id line description",
        "Datasheets_models_cost": "datasheet_id line description cost",
        "Datasheets_stratagems": "datasheet_id stratagem_id",
        "Datasheets_enhancements": "datasheet_id enhancement_id",
        "Datasheets_detachment_abilities": "datasheet_id detachment_ability_id",
        "Datasheets_leader": "leader_id attached_id",
    }
)

# Maps each foreign key column name, in any table, to the table whose ID it references.
FOREIGN_KEYS = {
    "faction_id": "factions",
    "source_id": "source",
    "detachment_id": "detachments",
    "ability_id": "abilities",
    "stratagem_id": "stratagems",
    "enhancement_id": "enhancements",
    "detachment_ability_id": "detachment_abilities",
    "datasheet_id": "datasheets",
    "leader_id": "datasheets",
    "attached_id": "datasheets",
}
