-- One row per base case and one-hot encoded spec feature.
WITH cells AS ${spec_feature_cells}
SELECT * FROM ${one_hot_cells}
