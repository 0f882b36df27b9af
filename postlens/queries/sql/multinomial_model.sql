-- uses: trial_models
SELECT label, term, weight, bias FROM trial_models WHERE trial = 'standard'
