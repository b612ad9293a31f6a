-- Once the stream has ended, the live table equals the batch aggregation.
SELECT * FROM ${aggregated_demand}
