"""Writers for lake tables, result tables and the purchase order files sent to suppliers."""
