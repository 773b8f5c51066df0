SELECT model_name, roc_auc FROM compare_models
