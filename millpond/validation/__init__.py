"""Schema definitions for JSON documents, and the expressions that validate values against them."""
