"""Readers and writers for raw inputs: quotes, vendor bar exports, equity
exports, level files, the level editor's change log, deals and setups."""
