"""Writers: versioned document collections, JSON Lines export, document stores."""
