SELECT sk, bk, dt_ultima_transacao, dt_primeira_transacao, dt_incl_reg, usr_incl_reg FROM user_dim_prior
