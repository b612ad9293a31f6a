"""Models trained on the data lake: demand forecasting, stock-out risk and store segmentation."""
