"""ERP jobs: extracting changed rows as chunk files, loading landed files, and building derived tables."""
