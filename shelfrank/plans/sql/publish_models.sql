SELECT 'mf' AS model, 'mf_user_factors' AS component, 'user_id' AS feature, user_id AS id,
       factors AS numbers
FROM mf_user_factors
UNION ALL SELECT 'mf', 'mf_product_factors', 'product_id', product_id, factors FROM mf_product_factors
UNION ALL SELECT 'logistic', 'logistic_weights', feature, feature_value, [weight] FROM logistic_weights
UNION ALL SELECT 'logistic', 'logistic_user_weights', 'user_id', user_id, [weight] FROM logistic_user_weights
UNION ALL SELECT 'logistic', 'logistic_means', feature, '', [mean_weight] FROM logistic_means
